"""Turn raw documents into tokens for training a language model.

Documents in no known language go, one of each group of near duplicates stays, personal data is masked,
sources are mixed to their target weights, and what is left is tokenised. Each stage takes the session,
the documents that the stage before it kept and the folder of tables, and its result is written as
Parquet and read again, so a lost executor costs at most the stage that is running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import language_id, personal_data, rank_array_bpe, simhash_groups, source_mix
from tidewater.session import new_work_dir
from tidewater.sources.landed import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents whose language is clear; the labels of all of them teach the model."""
    return language_id.keep_known_languages(docs, language_id.learn_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints of 4-word shingles differ in at most 4 bits."""
    return simhash_groups.keep_one_of_each(docs, words=4, bits=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces e-mail addresses, IP addresses, card numbers and phone numbers by their kind."""
    return personal_data.mask_personal_data(docs, personal_data.learn_field(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources reach their target weights."""
    return source_mix.repeat_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with their number and digests."""
    return rank_array_bpe.tokenize_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
