"""Score texts for toxicity with a small recurrent network.

A text is read in overlapping windows. Each word enters with an embedding of its own and one of its
character trigrams; a gated recurrent unit reads the window forwards and another backwards, attention
pools what they saw, and the text's score is that of its most toxic window. The network is trained in
numpy on labelled texts: in each of them, the window that scores highest stands for the text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import draw_sample, share

#: Longer runs of letters are read as several words.
WORDS = re.compile(r"[^\W\d_]{1,24}")
WINDOW, STEP = 32, 16
WORD_ROWS, GRAM_ROWS, SIZE, HIDDEN = 1 << 13, 1 << 12, 8, 8
#: A Python worker forgets the words it has seen at this number, and reads this many windows at once.
CACHED_WORDS, BATCH = 400_000, 2048


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def windows(words: np.ndarray) -> np.ndarray:
    """Overlapping windows over word numbers, filled up with 0."""
    n = max(1, -(-(len(words) - WINDOW) // STEP) + 1)
    padded = np.zeros((n - 1) * STEP + WINDOW, "i4")
    padded[: len(words)] = words
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP]


def characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of each word's character trigrams, and which of them are there."""
    held = np.array(words, "U26").view("u4").reshape(len(words), 26).astype("i4")
    rows = held[:, :-2] * 961 + held[:, 1:-1] * 31 + held[:, 2:]
    rows[:, 0] += 7  # a word's start is told from its middle
    return rows % GRAM_ROWS, held[:, :-2] > 0


class ToxicityNetwork:
    """The network's weights, and what a worker has computed from them for the words it has seen."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)
        part = {
            "word": (WORD_ROWS, SIZE), "gram": (GRAM_ROWS, SIZE), "in0": (2 * SIZE, 3 * HIDDEN), "in1": (2 * SIZE, 3 * HIDDEN),
            "back0": (HIDDEN, 3 * HIDDEN), "back1": (HIDDEN, 3 * HIDDEN), "look": (2 * HIDDEN,), "out": (2 * HIDDEN,),
        }
        self.part = {k: (draw.standard_normal(s) * 0.3).astype("f4") for k, s in part.items()}
        self.part |= {"bias0": np.zeros(3 * HIDDEN, "f4"), "bias1": np.zeros(3 * HIDDEN, "f4"), "level": np.zeros(1, "f4")}
        self.forget()

    def forget(self) -> None:
        """Starts the list of seen words anew; number 0 fills up windows."""
        self.numbers: dict[str, int] = {"": 0}
        self.read = [np.zeros((1, 3 * HIDDEN), "f4")] * 2

    def number(self, text: str) -> np.ndarray:
        known = self.numbers
        return np.array([known.setdefault(w, len(known)) for w in WORDS.findall(text.lower())], "i4")

    def inputs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each word's input, and the rows of the embeddings that it is made of."""
        rows = np.array([zlib.crc32(w.encode()) % WORD_ROWS for w in words])
        grams, there = characters(words)
        share_of = there / np.maximum(1, there.sum(1, keepdims=True))
        spelt = np.einsum("wg,wgs->ws", share_of.astype("f4"), self.part["gram"][grams])
        return np.c_[self.part["word"][rows], spelt], rows, grams, share_of

    def catch_up(self) -> None:
        """Computes what the recurrent units read for the words numbered since the last time."""
        new = list(self.numbers)[len(self.read[0]) :]
        for at in range(0, len(new), 20_000):
            inputs = self.inputs(new[at : at + 20_000])[0]
            self.read = [np.r_[self.read[d], inputs @ self.part[f"in{d}"] + self.part[f"bias{d}"]] for d in (0, 1)]

    def recur(self, read: np.ndarray, there: np.ndarray, direction: int, keep: list | None = None) -> np.ndarray:
        """The unit's states over ``read`` (window, position, gate); fills ``keep`` with what training needs."""
        back, h = self.part[f"back{direction}"], np.zeros((len(read), HIDDEN), "f4")
        states = np.empty((*there.shape, HIDDEN), "f4")
        for t in range(WINDOW) if direction == 0 else range(WINDOW - 1, -1, -1):
            x, fed = read[:, t], h @ back
            gates = sigmoid(x[:, : 2 * HIDDEN] + fed[:, : 2 * HIDDEN])
            stay, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN :] + reset * fed[:, 2 * HIDDEN :])
            after = np.where(there[:, t, None], new + stay * (h - new), h)
            if keep is not None:
                keep.append((t, h, stay, reset, new, fed[:, 2 * HIDDEN :]))
            states[:, t] = h = after
        return states

    def pool(self, states: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of windows from both units' states, with the attention and what it pooled."""
        looks = np.where(there, states @ self.part["look"], -1e9)
        looks = np.exp(looks - looks.max(1, keepdims=True))
        looks /= looks.sum(1, keepdims=True)
        pooled = np.einsum("bt,bth->bh", looks, states)
        return sigmoid(pooled @ self.part["out"] + self.part["level"]), looks, pooled

    def score_windows(self, held: np.ndarray) -> np.ndarray:
        self.catch_up()
        scores = []
        for at in range(0, len(held), BATCH):
            numbers = held[at : at + BATCH]
            there = numbers > 0
            states = np.concatenate([self.recur(self.read[d][numbers], there, d) for d in (0, 1)], axis=2)
            scores.append(self.pool(states, there)[0])
        return np.concatenate(scores)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Each text's score, from 0 to 1; texts without words score as an empty window does."""
        if len(self.numbers) > CACHED_WORDS:
            self.forget()
        held = [windows(self.number(t or "")) for t in texts]
        if not held:
            return np.zeros(0)
        starts = np.r_[0, np.cumsum(list(map(len, held)))[:-1]]
        return np.maximum.reduceat(self.score_windows(np.concatenate(held)), starts).astype("f8")

    def gradients(self, words: list[str], held: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the log loss of windows ``held``, whose numbers count ``words`` from 1."""
        part, there, n = self.part, held > 0, len(held)
        inputs, rows, grams, share_of = self.inputs(words)
        x = np.r_[np.zeros((1, 2 * SIZE), "f4"), inputs][held]
        kept, states = ([], []), []
        for d in (0, 1):
            states.append(self.recur(x @ part[f"in{d}"] + part[f"bias{d}"], there, d, kept[d]))
        both = np.concatenate(states, axis=2)
        scores, looks, pooled = self.pool(both, there)
        miss = ((scores - truth) / n).astype("f4")
        to_pooled = miss[:, None] * part["out"]
        by_look = np.einsum("bh,bth->bt", to_pooled, both)
        to_look = looks * (by_look - (looks * by_look).sum(1, keepdims=True))
        to_states = looks[:, :, None] * to_pooled[:, None] + to_look[:, :, None] * part["look"]
        found = {"out": miss @ pooled, "level": miss.sum(keepdims=True), "look": np.einsum("bt,bth->h", to_look, both)}
        to_x = np.zeros_like(x)
        for d in (0, 1):
            back = part[f"back{d}"]
            to_read, to_back, to_h = np.zeros((n, WINDOW, 3 * HIDDEN), "f4"), np.zeros_like(back), np.zeros((n, HIDDEN), "f4")
            for t, h, stay, reset, new, fed in reversed(kept[d]):
                to_h = to_h + to_states[:, t, d * HIDDEN : (d + 1) * HIDDEN]
                now = to_h * there[:, t, None]
                to_new = now * (1 - stay) * (1 - new * new)
                to_stay, to_reset = now * (h - new) * stay * (1 - stay), to_new * fed * reset * (1 - reset)
                to_read[:, t] = np.c_[to_stay, to_reset, to_new]
                to_fed = np.c_[to_stay, to_reset, to_new * reset]
                to_back += h.T @ to_fed
                to_h = to_h - now + now * stay + to_fed @ back.T
            found |= {f"back{d}": to_back, f"bias{d}": to_read.sum((0, 1)), f"in{d}": np.einsum("bti,btg->ig", x, to_read)}
            to_x += to_read @ part[f"in{d}"].T
        to_words = np.zeros((len(words) + 1, 2 * SIZE), "f4")
        np.add.at(to_words, held, to_x)
        found["word"], found["gram"] = np.zeros_like(part["word"]), np.zeros_like(part["gram"])
        np.add.at(found["word"], rows, to_words[1:, :SIZE])
        np.add.at(found["gram"], grams, share_of[:, :, None].astype("f4") * to_words[1:, None, SIZE:])
        return found

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = 14, rate: float = 0.02, seed: int = 5) -> ToxicityNetwork:
        """Trains on whole texts. In the first epochs any window of a text may stand for it."""
        draw = np.random.default_rng(seed)
        held = [windows(self.number(t)) for t in texts]
        words = np.array(list(self.numbers), object)
        every, starts = np.concatenate(held), np.r_[0, np.cumsum(list(map(len, held)))]
        mean, spread = ({k: np.zeros_like(v) for k, v in self.part.items()} for _ in range(2))
        step = 0
        for epoch in range(epochs):
            if epoch < 4:
                best = draw.integers(starts[:-1], starts[1:])
            else:
                self.read = [np.zeros((1, 3 * HIDDEN), "f4")] * 2
                scores = self.score_windows(every)
                best = np.array([a + scores[a:b].argmax() for a, b in zip(starts, starts[1:])])
            order = draw.permutation(len(texts))
            for at in range(0, len(order), 64):
                picked = order[at : at + 64]
                used, numbers = np.unique(np.r_[0, every[best[picked]].ravel()], return_inverse=True)
                found = self.gradients(words[used[1:]].tolist() or ["-"], numbers[1:].reshape(-1, WINDOW), labels[picked])
                step += 1
                for k, g in found.items():
                    mean[k] += 0.1 * (g - mean[k])
                    spread[k] += 0.01 * (g * g - spread[k])
                    self.part[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-6)
        self.forget()
        return self


def learn_toxicity(labelled: DataFrame, per_label: int = 1500) -> ToxicityNetwork:
    """Trains on about ``per_label`` toxic texts and twice as many others, or on all if there are fewer.

    ``labelled`` has ``doc_id``, ``text`` and ``toxic`` (1 or 0); rows with a null text or label teach nothing.
    """
    rows = []
    for toxic in (1, 0):
        own = labelled.where((F.col("toxic") == toxic) & F.col("text").isNotNull()).select("doc_id", "text", "toxic")
        rows += draw_sample(own, per_label * (2 - toxic)).orderBy("doc_id", "text").collect()
    network = ToxicityNetwork()
    return network.fit([r["text"] for r in rows], np.array([r["toxic"] for r in rows], "f4")) if rows else network


def toxicity_of(network: ToxicityNetwork, documents: DataFrame) -> Callable[[str], Column]:
    """A column function: text to its score from 0 to 1. Null texts score as empty ones."""
    shared = share(documents.sparkSession, network)

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            parts = [shared.value.score(series.iloc[at : at + 500].tolist()) for at in range(0, len(series), 500)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return F.pandas_udf(score, "double")
