"""Byte-level BPE encoding and decoding with a published vocabulary.

A word is held as its part boundaries and the merge rank of each adjacent pair of parts. The smallest
rank is found by scanning, its boundary is deleted, and the ranks beside it are looked up again, until
no pair can merge. Words are short and repeat, so each task keeps the ids of the words it has seen.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import share

NO_MERGE = 1 << 30
#: Words of more bytes than this are merged with arrays instead of lists.
LONG_WORD = 200
#: A Python worker forgets its words at this number, about 70 MB.
CACHED_WORDS = 300_000
#: Texts tokenised at once, which bounds the ids that a Python worker holds.
CHUNK = 500


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes stand for
    themselves, the others for the code points from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def pack(token_id: int) -> bytes:
    return token_id.to_bytes(4, "little")


class Tokenizer(dict):
    """Encodes and decodes text; as a dictionary it maps a word to its ids as little-endian 32-bit integers."""

    def __init__(self, vocabulary: dict[str, int], merges: list, special: dict[str, int], pattern: str):
        super().__init__()
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(merges)}
        self.vocabulary = {token: pack(i) for token, i in vocabulary.items()}
        self.special = {token: pack(i) for token, i in special.items()}
        self.split = regex.compile(pattern).findall
        self.letters = dict(enumerate(byte_letters()))
        of_letter = {letter: b for b, letter in self.letters.items()}
        self.pieces = {i: bytes(of_letter[c] for c in token) for token, i in vocabulary.items()}
        self.pieces |= {i: token.encode() for token, i in special.items()}

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        """Reads a ``tokenizers`` JSON file of a byte-level BPE model."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        return cls(spec["model"]["vocab"], spec["model"]["merges"], special, SPLIT)

    def __missing__(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1").translate(self.letters)
        parts = self._merge(letters) if len(letters) <= LONG_WORD else self._merge_long(letters)
        ids = b"".join([self.vocabulary[p] for p in parts])
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _merge(self, letters: str) -> list[str]:
        rank = self.ranks.get
        bounds = list(range(len(letters) + 1))
        found = [rank(pair, NO_MERGE) for pair in zip(letters, letters[1:])]
        found.append(NO_MERGE)
        while (least := min(found)) < NO_MERGE:
            i = found.index(least)
            del bounds[i + 1], found[i + 1]
            start, end = bounds[i], bounds[i + 1]
            merged = letters[start:end]
            found[i] = rank((merged, letters[end : bounds[i + 2]]), NO_MERGE) if i + 2 < len(bounds) else NO_MERGE
            if i:
                found[i - 1] = rank((letters[bounds[i - 1] : start], merged), NO_MERGE)
        return [letters[a:b] for a, b in zip(bounds, bounds[1:])]

    def _merge_long(self, letters: str) -> list[str]:
        """The same merges for long words, deleting every boundary that has the smallest rank in one step."""
        bounds = np.arange(len(letters) + 1)
        rank = self.ranks.get

        def beside(at: np.ndarray, bounds: np.ndarray) -> list[int]:
            a, b, c = bounds[at].tolist(), bounds[at + 1].tolist(), bounds[at + 2].tolist()
            return [rank((letters[i:j], letters[j:k]), NO_MERGE) for i, j, k in zip(a, b, c)]

        found = np.array(beside(np.arange(len(letters) - 1), bounds))
        while len(found) and (least := found.min()) < NO_MERGE:
            at = np.flatnonzero(found == least)
            run = np.r_[0, np.cumsum(np.diff(at) > 1)]  # in a run of overlapping pairs every other one merges
            first = at[np.searchsorted(run, run)]
            at = at[(at - first) % 2 == 0]
            bounds = np.delete(bounds, at + 1)
            left = at - np.arange(len(at))
            found = np.delete(found, np.minimum(at + 1, len(found) - 1))
            again = np.unique(np.r_[left - 1, left])
            again = again[(again >= 0) & (again < len(found))]
            found[again] = beside(again, bounds)
        return [letters[a:b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers. A special token's string becomes its id."""
        if not any(s in text for s in self.special):
            return b"".join(map(self.__getitem__, self.split(text)))
        out = []
        for part in regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text):
            out += [self.special[part]] if part in self.special else map(self.__getitem__, self.split(part))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


#: How byte-level vocabularies of this family cut text into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenize_texts(documents: DataFrame, tokenizer_file: str, with_ids: bool = True) -> DataFrame:
    """Encodes every text and decodes it again.

    Returns one row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers), ``decoded_sha256`` (of the decoded text in UTF-8) and, if ``with_ids``,
    ``ids``. A null text is an empty text, which has no tokens. Rows that repeat stay repeated.
    """
    shared = share(documents.sparkSession, Tokenizer.from_file(tokenizer_file))
    columns = ["n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * with_ids]

    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = shared.value
        for texts in (batch.slice(at, CHUNK) for batch in batches for at in range(0, len(batch), CHUNK)):
            encoded, digests, decoded_digests = [], [], []
            for text in texts:
                encoded.append(ids := tokenizer.encode(text.as_py() or ""))
                digests.append(hashlib.sha256(ids).hexdigest())
                decoded_digests.append(hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest())
            n_tokens = np.array([len(ids) // 4 for ids in encoded], "i8")
            held = [pa.array(n_tokens), pa.array(digests, pa.string()), pa.array(decoded_digests, pa.string())]
            if with_ids:
                ends = pa.array(np.r_[0, np.cumsum(n_tokens)].astype("i4"))
                held.append(pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(encoded), "<i4"))))
            yield pa.StructArray.from_arrays(held, columns)

    udf = F.arrow_udf(tokenize, "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)
    return documents.select("doc_id", udf("text").alias("tokens")).select("doc_id", "tokens.*")
