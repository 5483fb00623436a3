"""Near duplicates, search, URL templates, paragraph sketches, mixing and tokenising, against plain versions."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tokenizers
import xxhash
from pyspark.sql import functions as F

from tidewater.llm import ball_tree_search, paragraph_sketch, rank_array_bpe, simhash_groups, source_mix, url_templates
from tidewater.operators import components


def smallest_of_groups(items, linked):
    """Union of linked items by brute force: each item's smallest member."""
    group = {i: i for i in items}
    for a in items:
        for b in items:
            if linked(a, b) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 180)] + [(5, i) for i in range(6, 30)] + [(7, 7)]
    nodes = spark.range(0, 200).select(F.col("id").alias("node"), (F.col("id") * 2).alias("name"))
    got = {r["node"]: r["name"] for r in components.smallest_reachable(nodes, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 200 if 100 <= i <= 180 else 10 if 5 <= i < 30 else 2 * i for i in range(200)}


def test_size_estimates_stay_small_over_many_steps(spark, capsys):
    """Spark multiplies the estimates of joined tables, and keeps them in the driver's memory."""
    links = spark.range(0, 3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    nodes = spark.range(0, 3001).select(F.col("id").alias("node"), F.col("id").alias("name"))
    components.smallest_reachable(nodes, links).explain("cost")
    exponents = re.findall(r"sizeInBytes=[\d.]+E\+(\d+)", capsys.readouterr().out)
    assert all(int(e) < 100 for e in exponents)


def test_near_duplicates_equal_brute_force_over_several_shards(spark, monkeypatch):
    draw = np.random.default_rng(4)
    centres = draw.integers(0, 2**64, 150, "u8")
    prints = {int(c) for c in centres}
    for c in centres[:60]:
        for _ in range(6):
            prints.add(int(c) ^ sum(1 << int(b) for b in draw.integers(0, 64, 3)))
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    rows = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = simhash_groups.fingerprint_links(rows, 4, shard_size=100)
    nodes = rows.select(F.col("fingerprint").alias("node"), F.col("fingerprint").alias("name"))
    got = {r["node"]: r["name"] for r in components.smallest_reachable(nodes, links).collect()}
    assert got == smallest_of_groups(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4)


def test_fingerprints_of_odd_texts():
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text))
        hashes = [xxhash.xxh64(" ".join(words[i : i + 4]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ("", " \t\n", "One", "one Two three", "É É a b c d", "x " * 500, "a\u00a0b c\u2003d e f g"):
        assert simhash_groups.fingerprint(text, 4) % 2**64 == plain(text)
    assert simhash_groups.fingerprint(None, 4) == 0


def test_one_document_of_each_group_stays(spark):
    base = " ".join(f"word{i}" for i in range(300))
    rows = [(3, base, "a"), (1, base, "b"), (2, "other text of its own", "c"), (2, "other text of its own", "c"), (None, base, "d"), (9, None, "e"), (8, "", "f")]
    kept = simhash_groups.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    assert sorted((r["doc_id"] or -1) for r in kept.collect()) == [-1, 1, 2, 8]
    assert kept.columns == ["doc_id", "text", "fingerprint"]
    assert simhash_groups.keep_one_of_each(kept.limit(0)).count() == 0


def test_top_k_equals_brute_force_with_ties_and_odd_vectors(spark):
    draw = random.Random(2)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(6)]) for i in range(700)] + [(i, [0.5] * 6) for i in range(700, 900)]
    odd = [(900, None), (901, [float("nan")] * 6), (902, [None, 1.0]), (903, [float("inf")]), (904, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = table.select("vec_id", ball_tree_search.integer_vector(F.col("embedding")).alias("vector"))
    got = ball_tree_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), shard_size=150)
    held = {i: np.floor(256 * np.float32(v).astype("f8")).astype(int) for i, v in rows} | {904: np.zeros(6, int)}
    expected = set()
    for q in (i for i in held if i % 50 == 0):
        best = sorted((-int(held[q] @ v), i) for i, v in held.items() if i != q)[:5]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == expected
    assert ball_tree_search.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_top_k_over_many_balls_with_a_crowded_one(spark):
    """Vectors in far clusters, a third of them equal, so their ball takes several shards."""
    draw = np.random.default_rng(6)
    centres = draw.integers(-900, 900, (12, 8))
    held = {i: centres[i % 12] + draw.integers(-40, 40, 8) for i in range(2000)} | {i: centres[0] for i in range(2000, 3000)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in held.items()], "vec_id long, vector array<long>")
    queries = table.where("vec_id % 50 = 0")
    rows, ids = np.array(list(held.values())), np.array(list(held))
    expected = set()
    for q in ids[ids % 50 == 0].tolist():
        scores = rows @ held[q]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
        expected |= {(q, rank + 1, int(ids[i]), int(scores[i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in ball_tree_search.top_k(table, queries, shard_size=100).collect()} == expected
    few = ball_tree_search.top_k(table.where("vec_id < 3"), queries, shard_size=1)
    assert few.where("query_id > 0").groupBy("query_id").count().where("count != 3").isEmpty()
    assert few.where("query_id = 0").count() == 2
    assert ball_tree_search.top_k(table.limit(0), queries).count() == ball_tree_search.top_k(table, queries.limit(0)).count() == 0


def test_hosts_paths_rules_and_templates(spark):
    urls = [(1, "HTTP://A.Example.ORG/x?q"), (2, None), (3, "no scheme"), (4, "http://é.com"), (5, "s://h?x/y"), (6, "a://b://c/d#e")]
    table = spark.createDataFrame(urls, "page_id long, url string")
    got = table.select(url_templates.host_of(F.col("url")), url_templates.path_of(F.col("url"))).collect()
    assert [tuple(r) for r in got] == [("a.example.org", "/x"), ("", ""), ("", ""), ("é.com", ""), ("h", ""), ("b:", "//c/d")]
    rules = [url_templates.Rule("allow", "org", "/"), url_templates.Rule("block", "b.org", "/x/")]
    known = spark.createDataFrame([("b.org", "/x/1"), ("a.b.org", "/x/"), ("b.org", "/y"), ("cb.org", "/x/1"), ("b.com", "/")], "h string, p string")
    fit = url_templates.longest_rule(F.col("h"), F.col("p"), rules)
    assert [r[0] for r in known.select(fit["verdict"]).collect()] == ["block", "block", "allow", "allow", None]
    pages = [("h", f"/{part}/{i}", verdict, "t") for i in range(200) for part, verdict in (("bad", "block"), ("good", "allow"))]
    pages += [("h", "/bad/9999", None, "t"), ("h", "/good/9999", None, "t"), ("", "", None, "t")]
    judged = url_templates.judge_by_templates(spark.createDataFrame(pages, "host string, path string, known string, template string"))
    assert {(r["path"], r["judged"]) for r in judged.where("known is null and host = 'h'").collect()} == {("/bad/9999", "block"), ("/good/9999", "allow")}
    assert judged.count() == len(pages)


def test_templates_read_all_segments_of_a_path(spark):
    """Also where the good and the bad part ways late, and where one path is very long."""
    pages = [("h", f"/a/b/c/{part}/x/y/{i}", verdict) for i in range(60) for part, verdict in (("bad", "block"), ("good", "allow"))]
    pages += [("h", "/a/b/c/bad/x/y/9999", None), ("h", "/a/b/c/good/x/y/9999/", None), ("h", "/q" * 3000, None), ("h", None, None)]
    judged = url_templates.judge_by_templates(spark.createDataFrame(pages, "host string, path string, known string"))
    rows = [r for r in judged.collect() if r["known"] is None]
    assert {r["path"][:12]: r["judged"] for r in rows if r["path"] and r["path"][1] == "a"} == {"/a/b/c/bad/x": "block", "/a/b/c/good/": "allow"}
    assert judged.count() == len(pages) and url_templates.judge_by_templates(judged.limit(0)).count() == 0


def test_differing_paragraphs_are_recovered_whatever_their_number(spark):
    def lines(*ranges):
        return "\n".join(f"line {i}" for r in ranges for i in r)

    pairs = [(1, lines(range(50)), lines(range(48), range(60, 63))), (2, lines(range(900)), lines(range(900, 1500))), (3, "", None),
             (4, "same\n\nsame", "same"), (5, "x", ""), (None, "a\nb", "b\nc"), (1, lines(range(50)), lines(range(48), range(60, 63)))]
    held = spark.createDataFrame(pairs, "k long, a string, b string").select(
        "k", paragraph_sketch.paragraph_digests(F.col("a")).alias("one"), paragraph_sketch.paragraph_digests(F.col("b")).alias("two")
    )
    found = {r["k"]: (len(r["only_one"]), len(r["only_two"])) for r in paragraph_sketch.differing_paragraphs(held, ["k"]).collect()}
    assert found == {1: (2, 3), 2: (900, 600), 5: (1, 0), None: (1, 1)}
    alike = {r["k"]: r["likeness"] for r in paragraph_sketch.likeness(held, ["k"]).collect()}
    assert alike == pytest.approx({1: 48 / 53, 2: 0, 3: 1, 4: 1, 5: 0, None: 1 / 3})


def test_texts_without_common_paragraphs_are_compared_once(spark, monkeypatch):
    peeled, peel = [], paragraph_sketch._peel
    monkeypatch.setattr(paragraph_sketch, "_peel", lambda *args: peeled.append(1) or peel(*args))
    one, two = (F.expr(f"transform(sequence(1, 300), i -> '{side}' || i || '. ')") for side in "ab")
    digests = (paragraph_sketch.paragraph_digests(F.array_join(side, "")) for side in (one, two))
    held = spark.range(5).select("id", *(d.alias(name) for d, name in zip(digests, ("one", "two"))))
    assert {r["likeness"] for r in paragraph_sketch.likeness(held, ["id"]).collect()} == {0.0}
    assert len(peeled) == 1


def test_pairs_are_dealt_out_by_their_digests(spark, monkeypatch):
    """However small the pairs are beside their tables; also pairs that come twice, without keys or digests."""
    dealt, peel = [], paragraph_sketch._peel
    monkeypatch.setattr(paragraph_sketch, "_peel", lambda pairs, *args: dealt.append(pairs.rdd.getNumPartitions()) or peel(pairs, *args))
    monkeypatch.setattr(paragraph_sketch, "TASK_DIGESTS", 500, raising=False)
    texts = spark.range(100).selectExpr("if(id = 0, null, id) AS k", "array_join(transform(sequence(1, 40), i -> id || ' ' || i || '. '), '') AS text")
    one = paragraph_sketch.paragraph_digests(F.col("text"))
    held = texts.select("k", one.alias("one"), F.slice(one, 11, 30).alias("two"))
    nothing = held.limit(1).select(F.lit(-1).cast("long").alias("k"), F.slice("one", 1, 0).alias("one"), F.slice("one", 1, 0).alias("two"))
    got = [(r["k"], r["likeness"]) for r in paragraph_sketch.likeness(held.union(held).union(nothing), ["k"]).collect()]
    assert sorted(got, key=str) == sorted([(k or None, 0.75) for k in range(100)] * 2 + [(-1, 1.0)], key=str)
    assert dealt[0] == 1 + 2 * 100 * 70 // 500


def test_long_texts_keep_most_paragraphs_when_their_end_changes(spark):
    """Whatever their sentences begin with, and also without sentence marks, line feeds or spaces."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(800)]
    signs = "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(2000))
    texts = [". ".join(" ".join(words[i : i + 10]) for i in range(0, 800, 10)), " ".join(words), signs]
    rows = [(t, t[: len(t) * 3 // 4] + " another end") for t in texts]
    held = spark.createDataFrame(rows, "a string, b string").select(*(paragraph_sketch.paragraph_digests(F.col(c)) for c in "ab"))
    for one, two in held.collect():
        assert len(one) > 30 and len({*one} & {*two}) / len({*one} | {*two}) > 0.6


def test_apportionment_equals_dealing_one_seat_at_a_time(spark):
    draw = random.Random(6)
    votes = [(g, p, draw.choice([0, 1, 5, 40, 900]) * draw.random()) for g in range(12) for p in range(1 + g)]
    seats = {g: draw.choice([0, 1, 7, 100]) for g in range(12)}
    table = spark.createDataFrame([(g, p, v, seats[g]) for g, p, v in votes], "g int, p int, v double, s long")
    got = {(r["g"], r["p"]): r["quota"] for r in source_mix.apportion(table, ["g"], "p", "v", "s").collect()}
    expected = dict.fromkeys(got, 0)
    for g, n in seats.items():
        own = {p: v for h, p, v in votes if h == g and v > 0}
        for _ in range(n if own else 0):
            expected[g, max(own, key=lambda p: (own[p] / (2 * expected[g, p] + 1), -p))] += 1
    assert got == expected


def test_mix_reaches_targets_within_limits(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice(["a", "b", "b", "b", None]), "w " * draw.randint(0, 400)) for i in range(900)] + [(900, "tiny", "one two"), (901, "empty", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("taken", F.lit("x")).withColumn("n_chars", F.length("text").cast("long"))
    sizes = docs.select("doc_id", "source", source_mix.count_words(F.col("text")).alias("size"), "taken")
    mixed = source_mix.mix_sources(sizes, shard_rows=100).toPandas()
    assert len(mixed) == 902 and (mixed["taken"] <= 3 * mixed["size"]).all()
    for _, own in mixed.groupby("source", dropna=False):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 16 * 2 * (len(own) // 100 + 1)
    assert mixed.drop_duplicates("source")["target"].sum() == pytest.approx(mixed["size"].sum())
    corpus = source_mix.repeat_documents(docs, shard_rows=100)
    assert corpus.columns == docs.columns
    # Every document appears whole, as often as the nearest number of copies.
    whole = {r["doc_id"]: r["text"] for r in docs.collect()}
    copies = Counter((r["doc_id"], r["text"]) for r in corpus.collect())
    assert all(text == whole[doc_id] for doc_id, text in copies)
    expected = {i: int(t / n + 0.5) for i, n, t in zip(mixed["doc_id"], mixed["size"], mixed["taken"]) if n and int(t / n + 0.5)}
    assert {doc_id: n for (doc_id, _), n in copies.items()} == expected
    assert source_mix.repeat_documents(docs.limit(0)).count() == 0


def test_tokens_equal_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = ["", "Hello  world's\n\n end ", "<|endoftext|>a<|endoftext|>", "naïve 北京 🙂", "a" * 5000, "ab" * 900 + "é" * 700, "x\u0085y\u001cz", "1234567 ..."]
    rows = [(i, t) for i, t in enumerate(texts)] + [(50, None), (1, texts[1])]
    got = rank_array_bpe.tokenize_texts(spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit(1)), path).collect()
    assert len(got) == len(rows)
    for row in got:
        text = dict(rows)[row["doc_id"]] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row["ids"] == ids and row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
