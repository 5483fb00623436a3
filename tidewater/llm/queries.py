"""Jobs over a folder of tables (``<root>/<table>.parquet``), one per operator of this package."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    ball_tree_search,
    language_id,
    maxent_lm,
    personal_data,
    prefix_forest,
    rank_array_bpe,
    simhash_groups,
    source_mix,
    target_resampling,
    toxicity,
    url_templates,
)
from tidewater.llm.url_templates import Rule
from tidewater.sources.landed import read_table

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, and digests of its ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return rank_array_bpe.tokenize_texts(read_table(spark, root, "documents"), path, with_ids=False)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a third of the documents never teaches the model."""
    documents = read_table(spark, root, "documents")
    held_out = language_id.fold(F.col("doc_id"), 3) == 1
    model = language_id.learn_languages(documents.where(~held_out))
    guess = language_id.language_of(model, documents)("text")
    return documents.select("doc_id", held_out.alias("held_out"), guess.alias("guess")).select("doc_id", "held_out", "guess.*")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources at weights 1, 2, 3 takes."""
    documents = read_table(spark, root, "documents")
    sizes = documents.select("doc_id", "source", source_mix.count_words(F.col("text")).alias("size"))
    return source_mix.mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates that it belongs to."""
    return simhash_groups.group_near_duplicates(read_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds e-mail addresses, IP addresses, card numbers and phone numbers."""
    documents = read_table(spark, root, "documents")
    return personal_data.find_personal_data(documents, personal_data.learn_field(documents))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches by inner product, among all others, of every 50th vector id."""
    vectors = read_table(spark, root, "embeddings").select(
        "vec_id", ball_tree_search.integer_vector(F.col("embedding")).alias("vector")
    )
    return ball_tree_search.top_k(vectors, vectors.where("vec_id % 50 = 0"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL of every page is allowed: by the longest rule that fits, else by its path template,
    which is learned from the URLs that the rules decide."""
    pages = read_table(spark, root, "pages").select(
        "page_id", url_templates.host_of(F.col("url")).alias("host"), url_templates.path_of(F.col("url")).alias("path")
    )
    fitting = url_templates.longest_rule(F.col("host"), F.col("path"), URL_RULES)
    known = pages.withColumn("rule", fitting["rule"]).withColumn("known", fitting["verdict"])
    return url_templates.judge_by_templates(known).select(
        "page_id", "host", "path", "rule", F.coalesce("known", "judged").alias("verdict"), "template", "purity"
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is; a quarter of the documents never teaches the network."""
    documents = read_table(spark, root, "documents")
    held_out = language_id.fold(F.col("doc_id"), 4) == 2
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    network = toxicity.learn_toxicity(documents.where(~held_out).select("doc_id", "text").join(labels, "doc_id"))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of(network, documents)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def text_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """The log probability of every document, by token counts and by the model; a seventh of the documents
    never teaches it."""
    documents = read_table(spark, root, "documents")
    held_out = language_id.fold(F.col("doc_id"), 7) == 2
    scores = maxent_lm.score_texts(documents, documents.where(~held_out))
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scores.select("doc_id", held_out.alias("held_out"), *columns)


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents with 20 words or more, drawn by how much their words are like the benchmark's."""
    return target_resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def approximate_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """About the twenty nearest vectors by inner product, among all others, of every 20th vector id."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return prefix_forest.nearest(vectors, vectors.where("vec_id % 20 = 0"))
