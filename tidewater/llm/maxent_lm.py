"""A maximum-entropy language model that scores whole texts.

The probability of a token is that of its class, given the words before it, times that of the token in its
class, given the same words. Classes gather words that keep the same company: each word belongs to the very
frequent word that stands beside it most often, against chance. Both the classes and the words of a class
are the leaves of binary trees, and a token's probability is the product of those of the branches on its
way. The word before, the two before, words further back with others skipped, and the classes of all these
are features of each branch, hashed to weights that are trained by gradient steps over all training text. Each
task takes many steps on its share of the texts, and the weights of all tasks are then averaged.
Words that are too rare for the model's word list are leaves in groups, told apart by their counts, which a
join looks up. Groups and weights grow with the number of distinct words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from copy import copy
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import share
from tidewater.session import new_work_dir

END = b""
#: Weights are added up in Spark by slices of this size.
SLICE = 1 << 16
#: A task hands on its counts when it has this many distinct tokens.
HELD_TOKENS = 1_000_000
#: Training tokens for each task, at least, and for each weight in a task, so that what tasks send stays below what they read.
TASK_TOKENS, TOKENS_PER_WEIGHT = 4_000_000, 2
#: Each feature has its own part of the weights, which stays in a processor's cache while it is in use.
PARTS = 8
#: About how many branches are looked up at once.
BRANCHES = 1 << 17


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, then the end of the text."""
    return [*(text or "").encode().lower().split(), END]


def strings(values: Iterable[str]) -> pd.Series:
    """A plain column of strings, which Arrow takes in one piece whatever its size."""
    return pd.Series(list(values), dtype=object)


def token_counts(texts: DataFrame) -> DataFrame:
    """``token`` and ``n`` over the column ``text`` of all rows; the end of a text is the empty token."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()

        def hand_on() -> pd.DataFrame:
            table = pd.DataFrame({"token": strings(t.decode() for t in found), "n": list(found.values())})
            found.clear()
            return table

        for batch in batches:
            for text in batch["text"]:
                found.update(tokens_of(text))
                if len(found) > HELD_TOKENS:
                    yield hand_on()
        yield hand_on()

    return texts.select("text").mapInPandas(count, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))


def halve(ends: np.ndarray, low: np.ndarray, high: np.ndarray, links: np.ndarray, first: int) -> tuple[np.ndarray, ...]:
    """Cuts runs of leaves in two of about the same weight, until each leaf is alone.

    ``ends`` adds up the leaves' weights, from 0 on; run i has the leaves ``low[i]`` to ``high[i]`` and hangs
    on ``links[i]``, which is twice the fork above it, plus 1 on the right. Forks are numbered from ``first``.
    Returns the links of all leaves, the links of the new forks, and their log odds of the right side.
    """
    leaves, forks, odds = np.full(len(ends) - 1, -1), [], []
    while len(low):
        alone = high - low == 1
        leaves[low[alone]] = links[alone]
        low, high, links = low[~alone], high[~alone], links[~alone]
        cut = np.clip(np.searchsorted(ends, (ends[low] + ends[high]) / 2), low + 1, high - 1)
        forks.append(links)
        odds.append(np.log((ends[high] - ends[cut]) / (ends[cut] - ends[low])))
        new = first + np.arange(len(low))
        first += len(low)
        low, high, links = np.r_[low, cut], np.r_[cut, high], np.r_[2 * new, 2 * new + 1]
    return leaves, np.concatenate(forks), np.concatenate(odds)


class WordNumbers:
    """Numbers the words of the list by rank, and all others by groups that a hash deals them to."""

    def __init__(self, words: pd.DataFrame, in_group: np.ndarray):
        """``words`` has ``token`` and ``n``; ``in_group`` adds up the counts of each group, plus one for each
        of its words and one for words never seen."""
        self.numbers = {t.encode(): i for i, t in enumerate(words["token"])}
        self.n_listed, self.n_groups = len(words), len(in_group)
        self.log_counts = np.r_[np.log10(words["n"].to_numpy("f8") + 1), np.zeros(self.n_groups)]
        self.log_shares = np.r_[np.zeros(self.n_listed), -np.log10(in_group)]

    def number(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Numbers of all tokens of ``texts``, each text's number of tokens, and the tokens."""
        tokens, sizes = [], []
        for text in texts:
            found = tokens_of(text)
            sizes.append(len(found))
            tokens += found
        numbers = np.array([*map(self.numbers.get, tokens, repeat(-1))], "i4")
        for i in np.flatnonzero(numbers < 0):
            numbers[i] = self.n_listed + crc32(tokens[i]) % self.n_groups
        return numbers, np.array(sizes, "i8"), tokens


class BranchModel:
    """The trees of classes and words, and the weights of their branches."""

    def __init__(self, counts: np.ndarray, classes: np.ndarray, end: int, n_weights: int):
        """``counts`` and ``classes`` of all word numbers; ``end`` is the number of the end of a text."""
        self.classes, self.end = classes.astype("u4"), end
        order = np.lexsort((-counts, classes))
        ends = np.r_[0, np.cumsum(counts[order], dtype="f8")]
        edges = np.r_[np.flatnonzero(np.diff(classes[order], prepend=-1)), len(order)]
        tops, forks, odds = halve(ends[edges], np.array([0]), np.array([len(edges) - 1]), np.array([-1]), 0)
        leaves, more, more_odds = halve(ends, edges[:-1], edges[1:], tops, len(forks))
        self.leaves = np.empty(len(order), "i4")
        self.leaves[order] = leaves
        self.forks, self.odds = np.r_[forks, more].astype("i4"), np.r_[odds, more_odds].astype("f4")
        self.depths, links = np.zeros(len(order), "u1"), self.leaves
        while (links >= 0).any():
            self.depths += links >= 0
            links = np.where(links >= 0, self.forks[links >> 1], -1)
        # How sure each weight is: the variance that was met in training.
        self.weights, self.variance, self.trained = np.zeros(n_weights, "f4"), np.zeros(n_weights, "f4"), False

    def features(self, numbers: np.ndarray) -> np.ndarray:
        """Hashes of what stands before each token, a row for each feature. Nothing before its text counts."""
        before, ended = [], np.zeros(len(numbers), bool)
        for back in (1, 2, 3):
            word = np.r_[np.full(min(back, len(numbers)), self.end), numbers[:-back]]
            ended |= word == self.end
            before.append(np.where(ended, self.end, word))
        one, two, three = (w.astype("u8") for w in before)
        class_one, class_two, class_three = (self.classes[w].astype("u8") for w in before)
        named = [one, two, three, one << 32 | two, class_one << 32 | class_two, class_one << 32 | class_three]
        mixed = np.stack([(n * 8 + i + 1) * np.uint64(0x9E3779B97F4A7C15) for i, n in enumerate(named)])
        return ((mixed ^ mixed >> 29) * np.uint64(0xBF58476D1CE4E5B9) >> 32).astype("u4")

    def deepest_first(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """An order of the tokens in which those that are not at the root yet always come first, and how many
        these are at each level, from the leaves up."""
        depths = self.depths[numbers]
        return np.argsort(255 - depths, kind="stable"), len(depths) - np.cumsum(np.bincount(depths))[:-1]

    def branches(self, numbers: np.ndarray, order: np.ndarray, left: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]]:
        """The branches on the ways of the tokens that are not at the root yet, level by level, and several levels
        at once: how many are at each, their weights' cells in each part, whether they are on the right, and the
        log odds of that.

        All weights of one part are looked up before those of the next, so a part stays in the cache.
        """
        hashed, links = self.features(numbers)[:, order], self.leaves[numbers[order]]
        parts = np.split(self.weights, PARTS)
        shift = np.uint32(33 - len(parts[0]).bit_length())
        for levels in np.split(left, np.flatnonzero(np.diff(np.cumsum(left) // BRANCHES)) + 1) if len(left) else []:
            ways = []
            for n in levels:
                ways.append(links[:n])
                links = self.forks.take(links[:n] >> 1)
            way = np.concatenate(ways)
            fork = way >> 1
            odds, mixed = self.odds.take(fork), fork.astype("u4") * np.uint32(2654435769)
            cells = []
            for part, own in zip(parts, hashed):
                cells.append((np.concatenate([own[:n] for n in levels]) + mixed >> shift).astype("i8"))
                if self.trained:
                    odds += part.take(cells[-1])
            yield levels, cells, way & 1, odds

    def log_odds(self, numbers: np.ndarray) -> np.ndarray:
        """Natural log probability of each token after those before it."""
        order, left = self.deepest_first(numbers)
        logs, placed = np.zeros(len(numbers)), np.empty(len(numbers))
        for levels, _, right, odds in self.branches(numbers, order, left):
            odds *= (2 * right - 1).astype("f4")
            found = np.minimum(odds, 0) - np.log1p(np.exp(-np.abs(odds)))
            for n, own in zip(levels, np.split(found, np.cumsum(levels)[:-1])):
                logs[:n] += own
        placed[order] = logs
        return placed

    def add_gradient(self, numbers: np.ndarray, sums: np.ndarray) -> None:
        """Adds to ``sums``, for each weight, how much more often its branches go right than expected, and as
        imaginary part the variance of that; so both lie side by side in memory."""
        parts = np.split(sums, PARTS)
        for _, cells, right, odds in self.branches(numbers, *self.deepest_first(numbers)):
            expected = 1 / (1 + np.exp(-odds))
            both = np.empty(len(odds), "c8")
            both.real, both.imag = right - expected, expected * (1 - expected)
            for part, own in zip(parts, cells):
                np.add.at(part, own, both)

    def learn(self, texts: Iterable[np.ndarray]) -> None:
        """Takes a gradient step whenever the tokens met have grown by a tenth, and one at the end.

        A step is a Newton step for each weight on its own, by all variance met so far, and shared by the
        features of a branch.
        """
        sums, seen, new = np.zeros(len(self.weights), "c8"), 0, 0

        def step() -> None:
            self.variance += sums.imag
            self.weights += np.clip(sums.real / (self.variance + 2) / 4, -1, 1)
            self.trained = True
            sums[:] = 0

        for numbers in texts:
            self.add_gradient(numbers, sums)
            new += len(numbers)
            if new > seen / 10:
                step()
                seen, new = seen + new, 0
        if new:
            step()


def company(numbered: DataFrame, n_words: int, n_leading: int) -> DataFrame:
    """``number`` of each listed word and ``class``, the leading word that is its neighbour most often
    against chance. The leading words are the first ``n_leading`` of the ``n_words`` listed."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        met = np.zeros((n_words + 1) * n_leading, "i4")
        for batch in batches:
            for held in batch["numbers"]:
                numbers = np.minimum(np.frombuffer(held, "i4"), n_words).astype("i8")
                for away in (1, 2):
                    one, two = numbers[:-away], numbers[away:]
                    for word, leading in ((one, two), (two, one)):
                        led = leading < n_leading
                        np.add.at(met, word[led] * n_leading + leading[led], 1)
        pairs = np.flatnonzero(met[: n_words * n_leading])
        yield pd.DataFrame({"number": pairs // n_leading, "leading": pairs % n_leading, "n": met[pairs]})

    met = numbered.mapInPandas(count, "number long, leading long, n long")
    met = met.groupBy("number", "leading").agg(F.sum("n").alias("n")).checkpoint()
    often = met.groupBy("leading").agg(F.sum("n").alias("often"))
    against_chance = F.struct(F.col("n") / F.col("often"), -F.col("leading"))
    return met.join(F.broadcast(often), "leading").groupBy("number").agg(F.max_by("leading", against_chance).alias("class"))


def number_texts(texts: DataFrame, words: WordNumbers) -> DataFrame:
    """``numbers``: the word numbers of all texts, up to 50 texts to a row, as a table."""
    shared = share(texts.sparkSession, words)

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 50):
                yield pd.DataFrame({"numbers": [shared.value.number(batch["text"].iloc[at : at + 50])[0].tobytes()]})

    path = f"{new_work_dir(texts.sparkSession, 'numbered-texts')}/table"
    texts.select("text").mapInPandas(number, "numbers binary").write.option("compression", "zstd").parquet(path)
    return texts.sparkSession.read.parquet(path)


def learn_model(
    texts: DataFrame, counts: DataFrame, n_listed: int = 200_000, n_leading: int = 24, steps: int = 1, n_tasks: int | None = None
) -> tuple[WordNumbers, BranchModel, int, int]:
    """Fits the model on the column ``text`` of all rows; also returns the word numbers, the smallest count
    of a listed word, and the number of tokens.

    ``counts`` are their token counts. At most ``n_listed`` words, the most frequent, are in the word list
    that Spark's driver and every worker hold, with a group for every eight other words and at least two
    weights for every distinct word. The weights learn from all texts ``steps`` times, in ``n_tasks`` tasks;
    by default their number grows with the tokens.
    """
    spark = texts.sparkSession
    often = counts.groupBy("n").agg(F.count(F.lit(1)).alias("n_tokens"))
    top = often.orderBy(F.desc("n")).limit(n_listed).toPandas()
    fits = top[top["n_tokens"].cumsum() <= n_listed]
    least = int(fits["n"].min()) if len(fits) else int(top["n"].max() + 1 if len(top) else 1)
    words = counts.where(F.col("n") >= least).toPandas().sort_values(["n", "token"], ascending=[False, True], ignore_index=True)
    total = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    n_tokens, n_distinct = total[0] or 0, total[1]
    n_groups = 1 + (n_distinct - len(words)) // 8
    group = (F.crc32("token") % n_groups).alias("group")
    rare = counts.where(F.col("n") < least).groupBy(group).agg(F.sum(F.col("n") + 1).alias("n")).toPandas()
    in_group = np.ones(n_groups)
    in_group[rare["group"].to_numpy("i8")] += rare["n"].to_numpy("f8")
    numbers = WordNumbers(words, in_group)
    n_weights = max(PARTS * SLICE, 2 << n_distinct.bit_length())
    n_tasks = n_tasks or 1 + n_tokens // max(TASK_TOKENS, TOKENS_PER_WEIGHT * n_weights)
    numbered = number_texts(texts, numbers).coalesce(n_tasks)
    n_leading = min(n_leading, len(words))
    # After the classes of the leading words come those of words without company, rare words, and text ends.
    classes = np.full(len(words) + n_groups, n_leading + 1)
    classes[: len(words)] = n_leading
    if n_leading:
        met = company(numbered, len(words), n_leading).toPandas()
        classes[met["number"]] = met["class"]
    end = numbers.numbers.get(END, len(words) + crc32(END) % n_groups)
    if end < len(words):
        classes[end] = n_leading + 2
    model = BranchModel(np.r_[words["n"].to_numpy("f8"), in_group], classes, end, n_weights)

    def average(slices: pd.DataFrame) -> pd.DataFrame:
        """Weights by how sure each task is of them."""
        weighted, variance = np.zeros(SLICE), np.zeros(SLICE)
        for held in slices["learnt"]:
            one, sure = np.frombuffer(held, "f4").reshape(2, -1)
            weighted += one * sure.astype("f8")
            variance += sure
        both = np.stack([weighted / np.maximum(variance, 1e-30), variance / len(slices)])
        return pd.DataFrame({"slice": slices["slice"].iloc[:1], "learnt": [both.astype("f4").tobytes()]})

    for _ in range(steps):
        shared = share(spark, model)

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            # A worker keeps the shared model between its tasks, so each learns on a copy.
            own = copy(shared.value)
            own.weights, own.variance = own.weights.copy(), own.variance.copy()
            own.learn(np.frombuffer(held, "i4") for batch in batches for held in batch["numbers"])
            for i in range(0, len(own.weights), SLICE):
                yield pd.DataFrame({"slice": [i], "learnt": [np.stack([own.weights[i : i + SLICE], own.variance[i : i + SLICE]]).tobytes()]})

        learnt = numbered.mapInPandas(learn, "slice long, learnt binary").groupBy("slice")
        for row in learnt.applyInPandas(average, "slice long, learnt binary").toLocalIterator():
            at = slice(row["slice"], row["slice"] + SLICE)
            model.weights[at], model.variance[at] = np.frombuffer(row["learnt"], "f4").reshape(2, -1)
        model.trained = True
        shared.destroy()
    model.variance = None
    return numbers, model, least, n_tokens


def score_texts(documents: DataFrame, training: DataFrame, **settings) -> DataFrame:
    """Scores every text of ``documents`` by a model of the texts of ``training``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by token counts plus one) and ``score`` (by the model). A null text
    is an empty one, which has its end as only token. Rows that share a ``doc_id``, null included, add up
    to one. Without training texts both scores are 0.
    """
    counts = token_counts(training).checkpoint()
    words, model, least, n_tokens = learn_model(training, counts, **settings)
    shared = share(documents.sparkSession, (words, model))
    log_all = float(np.log10(n_tokens + counts.count() + 1))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each text, and one for each of its tokens that is not in the word list."""
        words, model = shared.value
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500].reset_index(drop=True)
                numbers, sizes, tokens = words.number(part["text"])
                starts = np.cumsum(sizes) - sizes
                logs = np.concatenate([model.log_odds(some) for some in np.split(numbers, starts[50::50])])
                logs = logs / np.log(10) + words.log_shares[numbers]
                listed = numbers < words.n_listed
                yield pd.DataFrame({
                    "doc_id": part["doc_id"], "token": strings(f" {d}" for d in part["doc_id"]), "n": 0, "n_tokens": sizes,
                    "n_listed": np.add.reduceat(listed.astype("i8"), starts), "score": np.add.reduceat(logs, starts),
                    "log_counts": np.add.reduceat(words.log_counts[numbers], starts),
                })
                owners = np.repeat(np.arange(len(part)), sizes)
                rare = Counter((int(owners[i]), tokens[i]) for i in np.flatnonzero(~listed))
                if rare:
                    ids = part["doc_id"].to_numpy()
                    yield pd.DataFrame({
                        "doc_id": [ids[o] for o, _ in rare], "token": strings(t.decode() for _, t in rare), "n": list(rare.values()),
                        "n_tokens": 0, "n_listed": 0, "score": 0.0, "log_counts": 0.0,
                    })

    columns = "doc_id long, token string, n long, n_tokens long, n_listed long, score double, log_counts double"
    # A text's own row has a key that no token can have and that no other text has.
    rows = documents.select("doc_id", "text").mapInPandas(score, columns)
    known = counts.where(F.col("n") < least).select(F.col("token").alias("known"), F.col("n").alias("times"))
    rare_log = F.col("n") * F.log10(F.coalesce("times", F.lit(0)) + 1)
    summed = rows.join(known, rows.token == known.known, "left").groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_listed") + F.sum(F.when(F.col("times").isNotNull(), F.col("n")).otherwise(0))).alias("n_known"),
        (F.sum("log_counts") + F.sum(rare_log)).alias("log_counts"), (F.sum("score") + F.sum(rare_log)).alias("score"),
    )
    return summed.select(
        "doc_id", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_all).alias("base_score"), "score",
    )
