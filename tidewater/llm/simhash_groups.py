"""Group near duplicates by SimHash fingerprints that differ in few bits.

A fingerprint sums up the hashes of a text's word shingles. Fingerprints are searched with vantage-point
trees: a node splits its fingerprints by their Hamming distance to a vantage point, and by the triangle
inequality a fingerprint within ``bits`` of a split distance may have partners on either side, while all
others have them on their own side only.

The upper part of one tree cuts the fingerprints into shards. A fingerprint outside a node's ball that
may have partners inside is copied to the inside, which brings the two ends of every link together in
some shard. Every shard then builds its own tree and finds the links between its fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.components import smallest_reachable

SEED = 42
#: Shingles hashed at once, which bounds the memory that a very long text takes.
CHUNK = 100_000
#: A tree's leaf compares all its fingerprints.
LEAF = 512


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit SimHash of the shingles of ``words`` words, A-Z lower-cased, as a signed integer.

    A bit is 1 if it is set in over half the hashes. A shorter text is one shingle; without words it is 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    line = memoryview(b" ".join(found))
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.r_[0, ends[:-1] + 1].tolist()
    n = max(1, len(found) - words + 1)
    last = ends[min(words, len(found)) - 1 :].tolist()
    ones = np.zeros(64, "i8")
    hashed = xxhash.xxh64_intdigest
    for at in range(0, n, CHUNK):
        hashes = [hashed(line[a:b], SEED) for a, b in zip(starts[at : min(n, at + CHUNK)], last[at : at + CHUNK])]
        bits = np.unpackbits(np.array(hashes, "<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype="i8")
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint_of(words: int) -> Callable[[str], Column]:
    """A column function: text to its fingerprint."""

    def hash_texts(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield pd.Series([fingerprint(t, words) for t in series], dtype="int64")

    return F.pandas_udf(hash_texts, "long")


def distances(point: np.uint64, prints: np.ndarray) -> np.ndarray:
    return np.bitwise_count(prints ^ point)


class VantageTree:
    """The upper part of a vantage-point tree, built on a sample of fingerprints.

    ``nodes`` holds (vantage point, split distance) in heap order; the leaves are the shards.
    """

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.nodes: list[tuple[np.uint64, int]] = []
        level = [sample]
        for _ in range(depth):
            below = []
            for prints in level:
                point = prints[0] if len(prints) else np.uint64(0)
                away = distances(point, prints)
                split = int(np.median(away)) if len(prints) else 32
                self.nodes.append((point, split))
                below += [prints[away <= split], prints[away > split]]
            level = below

    def shards(self, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """(row of ``prints``, shard), such that any two within ``bits`` have a shard in common."""
        points, splits = np.array([p for p, _ in self.nodes], "u8"), np.array([s for _, s in self.nodes], "i8")
        rows, node = np.arange(len(prints)), np.zeros(len(prints), "i8")
        for _ in range(self.depth):
            away = np.bitwise_count(prints[rows] ^ points[node]).astype("i8") - splits[node]
            inside, outside = away <= bits, away > 0
            rows, node = np.r_[rows[inside], rows[outside]], np.r_[2 * node[inside] + 1, 2 * node[outside] + 2]
        return rows, node - (2**self.depth - 1)


def links_in_shard(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links within ``bits`` that join all that any pairs of the distinct ``prints`` join.

    A branch keeps its own fingerprints and all that may be near them. A dense group gives about one link per fingerprint and leaf, not one per pair.
    """
    links: list[tuple[int, int]] = []
    stack = [(prints, prints)]
    while stack:
        own, everyone = stack.pop()
        if len(own) <= LEAF:
            links += leaf_links(own, everyone, bits)
            continue
        point = own[len(own) // 2]
        away, all_away = distances(point, own), distances(point, everyone).astype("i8")
        split = min(int(np.median(away)), int(away.max()) - 1)  # distinct fingerprints, so both sides have some
        inside = away <= split
        stack.append((own[inside], everyone[all_away <= split + bits]))
        stack.append((own[~inside], everyone[all_away > split - bits]))
    return links


def leaf_links(own: np.ndarray, everyone: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links of one leaf. Of each fingerprint's neighbours, those already joined to it get no link."""
    group = np.arange(len(everyone))
    links = []
    for point in own:
        near = np.flatnonzero(distances(point, everyone) <= bits)
        if len(near) > 1:
            joined, first = np.unique(group[near], return_index=True)
            if len(joined) > 1:
                links += [(int(point), other) for other in everyone[near[first]].tolist()]
                group[np.isin(group, joined)] = joined[0]
    return links


def fingerprint_links(prints: DataFrame, bits: int, shard_size: int = 60_000, sample_size: int = 20_000) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints (column ``fingerprint``) of ``bits`` or fewer
    differing bits, enough of them to join every group.

    The upper tree is fitted on a sample of ``sample_size`` fingerprints, the smallest by hash; every
    fingerprint is searched. A shard holds about ``shard_size`` of them, so their number follows the data.
    """
    n = prints.count()
    depth = max(0, int(np.ceil(np.log2(max(1, n / shard_size)))))
    sample = prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(sample_size if depth else 0)
    tree = VantageTree(sample.toPandas()["fingerprint"].to_numpy("i8").view("u8"), depth)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy("i8")
            rows, shard = tree.shards(own.view("u8"), bits)
            yield pd.DataFrame({"fingerprint": own[rows], "shard": shard})

    def search(group: pd.DataFrame) -> pd.DataFrame:
        found = np.array(links_in_shard(group["fingerprint"].to_numpy("i8").view("u8"), bits), "u8").reshape(-1, 2).view("i8")
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    placed = prints.mapInPandas(place, "fingerprint long, shard long")
    return placed.groupBy("shard").applyInPandas(search, "a long, b long")


def group_near_duplicates(documents: DataFrame, words: int = 4, bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 lowercase hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links of ``bits`` or fewer differing bits,
    the document's own included. Texts that are null, empty or without words have fingerprint 0 and link
    like any other. Rows that repeat stay repeated. A null ``doc_id`` is in a group but never names one,
    unless the group has no other.
    """
    prints = documents.select("doc_id", fingerprint_of(words)("text").alias("fingerprint")).checkpoint()
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    links = fingerprint_links(groups.select("fingerprint"), bits)
    named = smallest_reachable(groups.select(F.col("fingerprint").alias("node"), F.col("first").alias("name")), links)
    return prints.join(named, prints.fingerprint == named.node).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("name").alias("component_id")
    )


def keep_one_of_each(documents: DataFrame, words: int = 4, bits: int = 4) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest ``doc_id`` stays.

    Rows without ``doc_id`` cannot be told apart and all stay; of rows that repeat a ``doc_id`` one stays.
    """
    known = documents.where("doc_id is not null")
    grouped = group_near_duplicates(known.select("doc_id", "text"), words, bits)
    stay = grouped.where("doc_id = component_id").select("doc_id").distinct()
    kept = known.join(stay, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(documents.where("doc_id is null"))
