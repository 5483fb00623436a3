"""The jobs over a folder of tables, and the corpus pipeline, on small tables made up here."""

import hashlib
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tidewater.llm import queries

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, toxic string, score string, held_out int"


def write_tables(spark, root, n):
    """Documents in two languages, some odd, with columns that results use too; and the tables beside them."""
    plain = ["the cat sat on the mat and the dog is in the house", "der Hund ist in dem Haus und die Katze sitzt auf der Matte"]
    rows = [(i, f"{plain[i % 2]} number {i * i} " * (1 + i % 3), ("en", "de")[i % 2], "ab"[i % 2], 9, "x", "y", 5) for i in range(n)]
    if n:
        rows += [(n, None, None, None, None, None, None, None), (n + 1, "", "en", None, 0, None, None, None),
                 (n + 2, "½ ² 5", None, "a", 5, None, None, None), (n + 3, "long " * 50_000, None, "b", 1, None, None, None), rows[0], rows[1]]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(n)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, "the dog and the cat"), (2, None)][:n], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    urls = ["http://Example.org/es/x", "http://a.example.org/en/12", "http://b.com/fr/1?q", "http://b.com/de/1", "http://b.net/de/1", "no", None]
    spark.createDataFrame(list(enumerate(urls))[: 7 * n], "page_id long, url string").write.parquet(f"{root}/pages.parquet")
    vectors = np.random.default_rng(1).standard_normal((2 * n, 4)).tolist()
    held = [(i, v, i % 3) for i, v in enumerate(vectors)] + [(2 * n + 1, None, None)] * bool(n)
    spark.createDataFrame(held, "vec_id long, embedding array<float>, label int").write.parquet(f"{root}/embeddings.parquet")
    return str(root)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("tables"), 60)


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), 0)


def by_id(rows, key="doc_id"):
    return {r[key]: r for r in rows.collect()}


@pytest.mark.parametrize("job, folds, held", [(queries.toxicity_scores, 4, 2), (queries.document_languages, 3, 1), (queries.text_log_probabilities, 7, 2)])
def test_models_score_all_documents_and_name_those_held_out(spark, tables, job, folds, held):
    got = by_id(job(spark, tables))
    assert len(got) == 64
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % folds == held) for i, r in got.items())
    if job is queries.toxicity_scores:
        assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in got.values())
    if job is queries.document_languages:
        assert [got[i]["lang_pred"] for i in (0, 1, 60, 61, 62)] == ["en", "de", "und", "und", "und"]


def test_digests_groups_and_spans_of_odd_texts(spark, tables):
    tokens, groups, spans = (by_id(job(spark, tables)) for job in (queries.token_digests, queries.near_duplicate_groups, queries.personal_data_spans))
    nothing = hashlib.sha256(b"").hexdigest()
    for i in (60, 61):
        assert (tokens[i]["n_tokens"], tokens[i]["ids_sha256"], tokens[i]["decoded_sha256"]) == (0, nothing, nothing)
        assert (groups[i]["fingerprint"], groups[i]["component_id"]) == ("0" * 16, 60)
        assert (spans[i]["n_email"], spans[i]["base_sha256"], spans[i]["spans"]) == (0, nothing, "")


def test_rules_come_before_templates(spark, tables):
    got = by_id(queries.page_url_verdicts(spark, tables), "page_id")
    assert [(got[i]["rule"], got[i]["verdict"]) for i in range(4)] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")
    ]
    assert all(got[i]["rule"] is None and got[i]["verdict"] in ("allow", "block") for i in (4, 5, 6))
    assert (got[0]["host"], got[5]["host"], got[6]["path"]) == ("example.org", "", "")


def test_mixture_and_searches_answer_for_all_rows(spark, tables):
    assert queries.source_mixture(spark, tables).count() == 66
    assert queries.target_like_documents(spark, tables).count() == 66
    assert queries.nearest_vectors(spark, tables).count() == 3 * 5
    assert queries.approximate_neighbours(spark, tables).count() == 6 * 20


JOBS = [job for name, job in vars(queries).items() if getattr(job, "__module__", "") == queries.__name__ and "root" in job.__code__.co_varnames]


@pytest.mark.parametrize("job", JOBS, ids=[job.__name__ for job in JOBS])
def test_empty_tables_give_empty_results(spark, no_rows, job):
    assert job(spark, no_rows).count() == 0


def test_the_pipeline_keeps_whole_clean_documents(spark, tables, no_rows):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        assert docs.count() > 0 and all(r["text"] == texts[r["doc_id"]] for r in docs.collect()), name
    ids = {r["doc_id"] for r in docs.collect()}
    assert not ids & {60, 61, 62}
    tokens = corpus_pipeline.run(spark, tables)
    assert {r["doc_id"] for r in tokens.collect()} == ids
    assert corpus_pipeline.run(spark, no_rows).count() == 0
