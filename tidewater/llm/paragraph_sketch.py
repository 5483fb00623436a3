"""Fingerprint documents by their paragraphs and compare versions of them.

A fingerprint is an invertible Bloom lookup table. Each distinct paragraph has a digest, which is added to
one cell in each of three subtables; a cell holds the number of its digests and their exclusive or. Where
one version's table is taken from another's, the paragraphs they share cancel out. A cell that is left
with a single digest gives it away; taking that digest out of its other cells lays further ones bare,
until all differing paragraphs are known. If cells are left over, the tables were too small for the
difference, and the pair is compared again with larger ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Paragraphs end at line feeds and at the end of each sentence. What is then still longer than ``LONG``
#: characters is cut after the words whose hash says so, about one in ``CUT_WORDS``. All these cuts depend on
#: the text around them only, so an edit does not move the others.
PARAGRAPH_END = r"\n+|(?<=[.!?])\s+|(?<=[。！？])"
LONG, CUT_WORDS = 300, 12
#: Scripts without spaces between words, of which each character counts as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
WORD = rf"[{UNSPACED}]\s*|[^\s{UNSPACED}]+\s*|\s+"
#: The lowest bits of a digest check the others, which tells one digest from a mixture of several.
CHECK_BITS = 20
SUBTABLES = 3
#: About how many digests a task compares. Their tables take several hundred bytes for each of them.
TASK_DIGESTS = 200_000


def paragraph_digests(text: Column) -> Column:
    """Digests of the distinct paragraphs of a text; none for null and for texts without any."""
    cut = F.transform(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: F.when(F.length(p) > LONG, _pieces(p)).otherwise(F.array(p)))
    held = F.filter(F.flatten(cut), lambda p: p != "")
    return F.array_distinct(F.transform(held, lambda p: _checked(F.shiftrightunsigned(F.xxhash64(p), CHECK_BITS))))


def _pieces(paragraph: Column) -> Column:
    """A long paragraph, cut after some of its words."""

    def once(value: Column, use: Callable[[Column], Column]) -> Column:
        # As a lambda's variable, the value is not computed again for each element.
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def cut(words: Column) -> Column:
        last = F.size(words)
        ends = F.filter(F.sequence(F.lit(1), last), lambda i: (F.pmod(F.xxhash64(F.get(words, i - 1)), F.lit(CUT_WORDS)) == 0) | (i == last))
        return once(ends, lambda e: F.transform(e, lambda end, k: piece(words, F.coalesce(F.get(e, k - 1), F.lit(0)), end)))

    def piece(words: Column, start: Column, end: Column) -> Column:
        return F.array_join(F.slice(words, start + 1, end - start), "")

    return once(F.regexp_extract_all(paragraph, F.lit(WORD), F.lit(0)), cut)


def _checked(high: Column) -> Column:
    low = F.shiftrightunsigned(F.xxhash64(high), 64 - CHECK_BITS)
    return F.shiftleft(high, CHECK_BITS).bitwiseOR(low)


def _cell(digest: Column, subtable: Column, cells: Column) -> Column:
    return F.pmod(F.xxhash64(subtable, digest), cells)


def fingerprint(digests: Column, cells: int = 4) -> Column:
    """The table with ``cells`` cells in each subtable, written as hexadecimal text.

    Texts with the same paragraphs have the same fingerprint.
    """

    def cell(number: Column) -> Column:
        subtable = F.floor(number / cells).cast("int")
        own = F.filter(digests, lambda d: _cell(d, subtable, F.lit(cells)) == number % cells)
        mixed = F.aggregate(own, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(d))
        return F.concat(F.hex(F.size(own)), F.lit("."), F.hex(mixed))

    return F.lower(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(SUBTABLES * cells - 1)), cell), "-"))


def differing_paragraphs(pairs: DataFrame, keys: list[str], cells: int = 16, growth: int = 4, sweeps: int = 2) -> DataFrame:
    """The digests in only one of two versions: ``keys`` and the arrays ``only_one`` and ``only_two``, with
    a row for each pair that differs.

    ``pairs`` has a row for each pair, named by ``keys``, with the digests ``one`` and ``two``. A pair's
    first tables have as many cells in each subtable as it has digests, and at least ``cells``, so nearly all
    pairs are solved at once; only cells in use take space. Pairs that leave cells over are compared again
    with ``growth`` times as many, until none does. Of pairs that repeat their keys, null included, one counts.

    The rows of a pair stay in one partition from the first shuffle on, whatever the number of sweeps.
    """
    only_one, only_two = (F.collect_list(F.when(_given_away() & side, F.col("mixed"))) for side in (F.col("n") > 0, F.col("n") < 0))
    return _recover(_held(pairs, keys), keys, [only_one.alias("only_one"), only_two.alias("only_two")], cells, growth, sweeps)


def _given_away() -> Column:
    return F.col("subtable") == SUBTABLES


def _held(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """The pairs as they are, kept, since they are counted, compared, and some of them compared again."""
    return pairs.select(*keys, "one", "two").checkpoint()


def _recover(held: DataFrame, keys: list[str], results: list[Column], cells: int = 16, growth: int = 4, sweeps: int = 2) -> DataFrame:
    """``keys`` and ``results``, which are aggregated from the recovered digests of each pair that differs."""
    n_digests = F.size("one") + F.size("two")
    found, left = None, held.withColumn("cells", F.greatest(F.lit(cells), n_digests))
    while True:
        # Digests take little space until they are in tables, so the pairs are dealt out by their number, not their size.
        n_tasks = 1 + (left.agg(F.sum(n_digests)).first()[0] or 0) // TASK_DIGESTS
        dealt = left.repartition(n_tasks, *keys).dropDuplicates(keys)
        peeled = _peel(dealt, keys, sweeps).groupBy(*keys).agg(F.count_if(~_given_away()).alias("n_left"), *results).checkpoint()
        failed = peeled.where("n_left > 0").select(*(F.col(k).alias(f"failed_{k}") for k in keys))
        same = [F.col(k).eqNullSafe(F.col(f"failed_{k}")) for k in keys]
        solved = peeled.where("n_left = 0").drop("n_left")
        found = solved if found is None else found.unionByName(solved)
        if failed.isEmpty():
            return found
        left = left.join(failed, same, "left_semi").withColumn("cells", F.col("cells") * growth).checkpoint()


def _peel(pairs: DataFrame, keys: list[str], sweeps: int) -> DataFrame:
    """What is left of the difference of both tables, with the digests found as rows of a last subtable."""

    def row(subtable: Column, cell: Column, n: Column, mixed: Column) -> Column:
        return F.struct(subtable.alias("subtable"), cell.alias("cell"), n.alias("n"), mixed.alias("mixed"))

    def in_cells(n: Column, digest: Column) -> list[Column]:
        return [row(F.lit(t), _cell(digest, F.lit(t), F.col("cells")), n, digest) for t in range(SUBTABLES)]

    def add_up(rows: DataFrame) -> DataFrame:
        summed = rows.select(*keys, "cells", "row.*").groupBy(*keys, "cells", "subtable", "cell").agg(
            F.sum("n").alias("n"), F.bit_xor("mixed").alias("mixed")
        )
        return summed.where("n != 0 or mixed != 0")

    def signed(side: str, n: int) -> Column:
        return F.transform(side, lambda d: F.struct(F.lit(n).cast("long").alias("n"), d.alias("digest")))

    digests = pairs.select(*keys, "cells", F.explode(F.concat(signed("one", 1), signed("two", -1))).alias("d"))
    table = add_up(digests.select(*keys, "cells", F.explode(F.array(*in_cells(F.col("d.n"), F.col("d.digest")))).alias("row")))
    n, mixed = F.col("n"), F.col("mixed")
    for step in range(sweeps * SUBTABLES):
        # One subtable at a time, because there each digest is in one cell only and is taken out once.
        subtable = step % SUBTABLES
        single = (
            (F.col("subtable") == subtable) & (F.abs(n) == 1)
            & (mixed == _checked(F.shiftrightunsigned(mixed, CHECK_BITS)))
            & (F.col("cell") == _cell(mixed, F.lit(subtable), F.col("cells")))
        )
        itself = row(F.col("subtable"), F.col("cell"), n, mixed)
        taken_out = F.array(itself, *in_cells(-n, mixed), row(F.lit(SUBTABLES), mixed, n, mixed))
        table = add_up(table.select(*keys, "cells", F.explode(F.when(single, taken_out).otherwise(F.array(itself))).alias("row")))
    return table


def likeness(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``likeness``: the share of both versions' distinct paragraphs that they have in common.

    Two versions without paragraphs are alike (1). ``pairs`` is as for ``differing_paragraphs``.
    """
    held = _held(pairs, keys)
    differing = _recover(held, keys, [F.count_if(_given_away()).alias("n_differing")])
    sizes = held.select(*(F.col(k).alias(f"of_{k}") for k in keys), (F.size("one") + F.size("two")).alias("n_both"))
    joined = sizes.join(differing, [F.col(f"of_{k}").eqNullSafe(F.col(k)) for k in keys], "left")
    n_differing = F.coalesce("n_differing", F.lit(0))
    alike = F.when(F.col("n_both") == 0, 1.0).otherwise((F.col("n_both") - n_differing) / (F.col("n_both") + n_differing))
    return joined.select(*(F.col(f"of_{k}").alias(k) for k in keys), alike.alias("likeness"))
