"""Tell the language of a text by its words, backing off to character n-grams.

A known word scores by its log frequency in each language. An unseen word scores by its longest
character n-grams that any language knows, word boundaries included, and shorter ones where those are
unknown too. The scores of all words of a text add up, and the language with the highest sum wins.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import share

WORDS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
#: Words looked up at once, which bounds the memory that a very long text takes.
CHUNK = 50_000


class LanguageModel:
    """Log frequencies of words and character n-grams per language.

    ``counts`` has ``lang``, ``word`` and ``n``; ``longest`` is the length of the longest n-grams.
    """

    def __init__(self, counts: pd.DataFrame, longest: int = 5):
        self.langs = sorted(counts["lang"].unique())
        self.longest = longest
        place = {lang: i for i, lang in enumerate(self.langs)}
        words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(self.langs), "f4"))
        grams = [defaultdict(lambda: np.zeros(len(self.langs), "f4")) for _ in range(longest + 1)]
        for lang, word, n in counts[["lang", "word", "n"]].itertuples(index=False):
            at = place[lang]
            words[word][at] += n
            for size in range(1, longest + 1):
                for gram in self.grams(word, size):
                    grams[size][gram][at] += n
        self.rows: dict[str, int] = {}
        self.gram_rows: list[dict[str, int]] = []
        scores = [self._learn(words, self.rows, 0)] if words else []
        for table in grams:
            self.gram_rows.append({})
            if table:
                scores.append(self._learn(table, self.gram_rows[-1], sum(map(len, scores))))
        self.scores = np.vstack(scores) if scores else np.zeros((0, 0), "f4")

    @staticmethod
    def grams(word: str, size: int) -> list[str]:
        marked = f"<{word}>"
        return [marked[i : i + size] for i in range(len(marked) - size + 1)]

    @staticmethod
    def _learn(table: dict[str, np.ndarray], rows: dict[str, int], first: int) -> np.ndarray:
        rows.update(zip(table, range(first, first + len(table))))
        counts = np.array(list(table.values()))
        return np.log((counts + 0.5) / (counts.sum(0) + 0.5 * len(table))).astype("f4")

    def back_off(self, word: str) -> list[int]:
        """Rows of the longest n-grams of ``word`` that are known."""
        for size in range(self.longest, 0, -1):
            known = self.gram_rows[size]
            if found := [known[g] for g in self.grams(word, size) if g in known]:
                return found
        return []

    def judge(self, text: str | None) -> tuple[str, float]:
        """The language and its probability among the learned ones."""
        words = WORDS.findall(text.lower()) if text else []
        # The expression takes signs such as fractions for letters.
        if not self.langs or not any(c.isalpha() for word in words for c in word):
            return UNKNOWN, 0.0
        total = np.zeros(len(self.langs))
        for start in range(0, len(words), CHUNK):
            found, unseen = [], []
            for word in words[start : start + CHUNK]:
                if (row := self.rows.get(word)) is not None:
                    found.append(row)
                elif rows := self.back_off(word):
                    unseen.append(rows)
            total += self.scores[found].sum(0, dtype="f8")
            if unseen:
                sizes = np.array(list(map(len, unseen)))
                flat = self.scores[[r for rows in unseen for r in rows]]
                total += (np.add.reduceat(flat, np.r_[0, np.cumsum(sizes)[:-1]]) / sizes[:, None]).sum(0)
        odds = np.exp(total - total.max())
        return self.langs[int(odds.argmax())], float(odds.max() / odds.sum())


def learn_languages(documents: DataFrame, docs_per_lang: int = 1000, longest: int = 5) -> LanguageModel:
    """Fits the model on about ``docs_per_lang`` documents of each language (all, if there are fewer).

    The sample follows a hash of ``doc_id``, so reruns agree. Rows without text or lang teach nothing.
    What reaches Spark's driver are the word counts of that sample, however many documents there are.
    """
    labelled = documents.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n_docs"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.join(F.broadcast(sizes), "lang").where(draw < docs_per_lang / F.col("n_docs"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for lang, text in zip(batch["lang"], batch["text"]):
                found.update((lang, word) for word in WORDS.findall(text.lower()))
            yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["lang", "word", "n"])

    counts = sample.select("lang", "text").mapInPandas(count, "lang string, word string, n long")
    return LanguageModel(counts.groupBy("lang", "word").agg(F.sum("n").alias("n")).orderBy("lang", "word").toPandas(), longest)


def language_of(model: LanguageModel, documents: DataFrame) -> Callable[[str], Column]:
    """A column function: text to a struct of ``lang_pred`` and ``score``.

    Null texts and texts without a letter are ``und`` with score 0, as is everything when no language
    was learned.
    """
    shared = share(documents.sparkSession, model)

    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        loaded = shared.value
        for series in texts:
            yield pd.DataFrame([loaded.judge(t) for t in series], columns=["lang_pred", "score"])

    return F.pandas_udf(judge, "lang_pred string, score double")


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document; repeated rows stay repeated."""
    return documents.select("doc_id", language_of(model, documents)("text").alias("guess")).select("doc_id", "guess.*")


def keep_known_languages(documents: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The documents whose language is known with a probability of ``least`` or more, columns unchanged."""
    packed = documents.select(F.struct(*documents.columns).alias("document"), language_of(model, documents)("text").alias("guess"))
    return packed.where((F.col("guess.lang_pred") != UNKNOWN) & (F.col("guess.score") >= least)).select("document.*")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds
