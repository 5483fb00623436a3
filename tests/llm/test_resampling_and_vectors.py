"""Resampling towards a target, the prefix forest and hard negatives, against plain versions on small rows."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import packed_negatives, prefix_forest, target_resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_buckets(text, run, buckets):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, run + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


@pytest.mark.parametrize("run", [1, 3])
def test_features_of_texts_cut_into_blocks(monkeypatch, run):
    monkeypatch.setattr(target_resampling, "BLOCK", 7)
    for text in ("", " ", "One", "a b c", "É_é-x9 \x00\x7f Ab{c}d  e", "long" * 40 + " b c d e f g", "one two three four " * 9):
        blocks = list(target_resampling.feature_buckets(text.encode(), run, 97))
        n, expected = plain_buckets(text, run, 97)
        assert sum(b[0] for b in blocks) == n and sorted(x for b in blocks for x in b[1].tolist()) == sorted(expected)


def plain_resample(documents, target, run):
    corpus, wanted = np.zeros(50), np.zeros(50)
    for counts, texts in ((corpus, [t for _, t in documents]), (wanted, target)):
        for text in texts:
            np.add.at(counts, plain_buckets(text, run, 50)[1], 1)
    ours, theirs = corpus.sum() + 50, wanted.sum() + 50
    gain = [math.floor(1000 * math.log((t + 1) * ours / ((s + 1) * theirs))) for s, t in zip(corpus, wanted)]
    rows = []
    for doc_id, text in documents:
        n, found = plain_buckets(text, run, 50)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        drawn = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((n, doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))))
    taking = sorted((-r[4], -1 if r[1] is None else r[1]) for r in rows if r[0] >= 5)
    return rows, taking[: len(taking) * 30 // 100]


@pytest.mark.parametrize("run", [1, 2])
def test_resampling_equals_a_plain_version(spark, run):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    documents = [(i, " ".join(draw.choices(words, k=draw.randint(0, 30)))) for i in range(400)]
    documents += [(400, None), (401, ""), (402, "w1 " * 50_000), (None, "w1 w2 w3 w4 w5 w6"), (7, documents[7][1]), (7, documents[7][1])]
    target = [" ".join(draw.choices(words[:9], k=20)) for _ in range(30)] + [None]
    table = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, score string").repartition(5)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = target_resampling.resample(table, goal, percent=30, run=run, buckets=50, min_words=5).collect()
    rows, drawn = plain_resample(documents, target, run)
    assert sorted(map(str, (tuple(r)[:4] for r in got))) == sorted(map(str, (r[1:] for r in rows)))
    ranked = sorted((r["rank"], -r["score"], -1 if r["doc_id"] is None else r["doc_id"]) for r in got if r["rank"])
    assert ranked == [(i + 1, *d) for i, d in enumerate(drawn)]


def test_resampling_of_empty_tables(spark):
    table = spark.createDataFrame([(1, "a b c " * 10)], "doc_id long, text string")
    assert target_resampling.resample(table.limit(0), table).count() == 0
    row = target_resampling.resample(table, table.limit(0), percent=100).first()
    assert (row["n_features"], row["rank"]) == (30, 1)


def test_ranks_of_many_equal_scores_over_many_segments(spark):
    """Also where most rows share one score and one id."""
    rows = [(i % 900 if i % 3 else 5, i % 4 if i % 3 else 9, i % 10 != 0) for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, score long, takes_part boolean").repartition(9)
    got = target_resampling.rank_highest(table, 50, samples=200, segment_rows=100).collect()
    taking = sorted((-s, i) for i, s, t in rows if t)
    assert len(got) == 6000
    assert sorted((r["rank"], -r["score"], r["doc_id"]) for r in got if r["rank"]) == [(n + 1, *x) for n, x in enumerate(taking[: len(taking) // 2])]


def vector_rows(n, dims=8, seed=1):
    """Vectors in clusters, with a large group of equal ones."""
    draw = np.random.default_rng(seed)
    centres = draw.standard_normal((max(2, n // 40), dims))
    held = centres[draw.integers(0, len(centres), n)] + 0.3 * draw.standard_normal((n, dims))
    held[n // 2 : n // 2 + n // 4] = held[0]
    return held.astype("f4").astype("f8")


ODD_VECTORS = [(10_000, None), (10_020, [float("nan")] * 8), (10_040, [None] * 8), (10_060, [0.0] * 8), (10_080, [float("-inf")] * 8), (10_100, [])]


@pytest.mark.parametrize("shard_size", [5_000, 250])
def test_forest_finds_most_true_neighbours(spark, shard_size):
    held = vector_rows(2000)
    rows = [(i, v.tolist()) for i, v in enumerate(held)]
    table = spark.createDataFrame([(*r, 0.5) for r in rows + ODD_VECTORS + rows[:50]], "vec_id long, vector array<float>, score double")
    found = {}
    for r in prefix_forest.nearest(table, table.where("vec_id % 20 = 0"), k=10, shard_size=shard_size).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(tuple(r)[1:])
    assert sorted(found) == list(range(0, 2000, 20))
    hits = 0
    for query, answers in found.items():
        scores = held @ held[query]
        scores[query] = -np.inf
        assert [a[0] for a in answers] == list(range(1, 11))
        assert answers == sorted(answers, key=lambda a: (-a[2], a[1])) and query not in [a[1] for a in answers]
        assert [a[2] for a in answers] == pytest.approx([scores[a[1]] for a in answers], abs=1e-12)
        hits += sum(a[2] >= np.sort(scores)[-10] - 1e-9 for a in answers)
    assert hits >= 0.9 * 10 * len(found)
    copies = [a[1] for a in found[0]]
    assert copies == sorted(copies) or len({a[2] for a in found[0]}) > 1


def test_forest_meets_few_rows_of_clustered_vectors():
    held = prefix_forest.unit(vector_rows(8000, 16)[:4000])
    forest = prefix_forest.PrefixForest(held, 10)
    met = [len(rows) for rows in forest.candidates(prefix_forest.unit(held[:100]))]
    assert np.mean(met) < 0.3 * len(held)


def test_forest_of_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (20, [0.5]), (3, [-1.0, 1.0])], "vec_id long, vector array<double>")
    got = {tuple(r) for r in prefix_forest.nearest(table, table.where("vec_id % 20 = 0")).collect()}
    assert got == {(0, 1, 20, 0.5), (0, 2, 3, -1.0), (20, 1, 0, 0.5), (20, 2, 3, -0.5)}
    assert prefix_forest.nearest(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("largest", [0, 3, 256, 10**6, 2**28])
def test_packed_products_are_exact(largest):
    draw = np.random.default_rng(8)
    vectors, queries = draw.integers(-largest, largest + 1, (21, 5)), draw.integers(-largest, largest + 1, (4, 5))
    vectors[0], queries[0] = -largest, largest
    assert (packed_negatives.PackedProducts(vectors, largest).scores(queries) == queries @ vectors.T).all()


def plain_negatives(rows, anchors, n):
    expected = set()
    for anchor in anchors:
        label, vector = rows[anchor]
        scored = sorted((-int(vector @ v), i) for i, (_, v) in rows.items() if i != anchor)
        for score, positive in [x for x in scored if rows[x[1]][0] == label][:n]:
            near = [x for x in scored if rows[x[1]][0] != label and 80 * -score <= 100 * -x[0] <= 100 * -score][:n]
            expected |= {(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i) in enumerate(near)}
    return expected


@pytest.mark.parametrize("shard_size", [5_000, 100])
def test_hard_negatives_equal_brute_force(spark, shard_size):
    held = np.floor(20 * vector_rows(600)).astype("i8")
    rows = {i: (int(i * 7 % 5), v) for i, v in enumerate(held)}
    odd = [(700, 1, None), (701, None, [1] * 8), (702, 1, [1, None]), (703, 2, [])]
    listed = [(i, label, v.tolist()) for i, (label, v) in rows.items()]
    table = spark.createDataFrame([(*r, 1) for r in listed + odd + listed[:90]], "vec_id long, label int, vector array<long>, rank int")
    table = table.where("vector is null or not exists(vector, x -> x is null)")
    rows[703] = (2, np.zeros(8, "i8"))
    got = packed_negatives.mine_hard_negatives(table, table.where("vec_id % 50 = 0"), 4, 4, shard_size=shard_size)
    assert {tuple(r) for r in got.collect()} == plain_negatives(rows, range(0, 600, 50), 4)
    assert got.count() > 0


def test_hard_negatives_of_empty_tables(spark):
    table = spark.createDataFrame([(0, 1, [1, 2]), (1, 1, [2, 1])], "vec_id long, label int, vector array<long>")
    assert packed_negatives.mine_hard_negatives(table, table).count() == 0
    assert packed_negatives.mine_hard_negatives(table.limit(0), table.limit(0)).count() == 0
    assert packed_negatives.mine_hard_negatives(table.where(F.lit(True)), table.limit(0)).count() == 0
