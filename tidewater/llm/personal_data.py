"""Find personal data in text: patterns with checks, and a skip-chain random field for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers whose form is complete.
The random field labels mentions: what the patterns found, and other tokens with a digit or an ``@``. Each
mention has a potential for its own form and its neighbours, adjacent mentions share one, and so do all
mentions of one entity, however far apart. Messages passed along these links until they settle give an entity
the same label in a whole document. So a mention that no pattern matches is found by its likes, and numbers
that are like nothing a pattern found are left alone.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import draw_sample, share

KINDS = ("email", "ip", "card", "phone")
#: What may stand before and must stand after the @ of an e-mail address.
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
LABELS = ("none", *KINDS)
#: A token that could be personal data, without the punctuation around it.
TOKEN = re.compile(r"(?<![^\s\"'(<\[,;:=])[^\s\"'(<\[,;:=]*[0-9@][^\s\"')>\],;]*")
CONTEXT = re.compile(r"[^\W\d_]+")
FEATURES = 1 << 12


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)] if i % 2 else d) for i, d in enumerate(reversed(digits))) % 10 == 0


def emails(text: str) -> Iterator[tuple[str, int, int]]:
    """E-mail addresses, sought from each @ outwards, so that long words without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in MAILBOX:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def holds(kind: str, found: str) -> bool:
    """The check that a match of the other patterns must pass."""
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))
    digits = re.sub(r"[^0-9]", "", found)
    return 16 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every pattern's matches that pass their check, by kind and start."""
    spans = list(emails(text))
    for kind in PATTERNS:
        spans += [(kind, m.start(), m.end()) for m in PATTERNS[kind].finditer(text) if holds(kind, m.group())]
    return spans


def shape(token: str) -> str:
    """The token's form: runs of digits and letters with their rough lengths, and its other characters."""
    runs = re.findall(r"[0-9]+|[^\W\d_]+|[\W_]", token)
    return "".join(f"9{min(len(r), 20)}" if r[0].isdigit() else "a" if r[0].isalpha() else r for r in runs)


def features(text: str, start: int, end: int) -> list[int]:
    """Hashed features of a token: its form, parts of its form, and the words on either side."""
    token = text[start:end]
    form = shape(token)
    digits = re.sub(r"[^0-9]", "", token)
    before, after = CONTEXT.findall(text[max(0, start - 30) : start]), CONTEXT.findall(text[end : end + 30])
    named = [
        "bias", "form " + form, "start " + form[:4], "end " + form[-4:], f"digits {min(20, len(digits))}",
        f"check digit {len(digits) < 20 and luhn(digits)} {len(digits) >= 16}",
        *(f"has {c}" for c in "@.+-=()" if c in token),
        "before " + (before[-1].lower() if before else ""), "after " + (after[0].lower() if after else ""),
        "left " + text[max(0, start - 1) : start], "right " + text[end : end + 1],
    ]
    return [zlib.crc32(n.encode("utf-8", "replace")) % FEATURES for n in named]


class SkipChainField:
    """The random field: weights of features per label, and how labels agree along the links."""

    def __init__(self, weights: np.ndarray, beside: np.ndarray, alike: np.ndarray):
        self.weights, self.beside, self.alike = weights, beside, alike

    @classmethod
    def fit(cls, texts: list[str], epochs: int = 12, rate: float = 0.5) -> SkipChainField:
        """Learns from the labels that the patterns give the tokens of ``texts``.

        Piecewise: the features by softmax regression, the links by how often the labels at their ends
        go together against chance. A mention that no pattern finds teaches nothing if one finds another
        mention of its entity, as its true label is then in doubt.
        """
        rows, labels, beside, alike = [], [], [], []
        for text in texts:
            found, given = mentions(text, pattern_spans(text))
            entity, known, last = entities(text, found), np.array(given, "i8"), {}
            sure = (known > 0) | ~np.isin(entity, entity[known > 0])
            beside += [(given[i], given[i + 1]) for i in neighbours(found) if sure[i] and sure[i + 1]]
            for i in np.flatnonzero(sure).tolist():
                rows.append(features(text, *found[i]))
                labels.append(given[i])
                if entity[i] in last:
                    alike.append((last[entity[i]], given[i]))
                last[entity[i]] = given[i]
        n = len(LABELS)
        weights = np.zeros((FEATURES, n))
        if rows:
            flat, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), list(map(len, rows)))
            truth = np.eye(n)[labels]
            often = np.bincount(flat, minlength=FEATURES)[:, None] + 1.0
            for _ in range(epochs):
                scores = np.zeros((len(rows), n))
                np.add.at(scores, owner, weights[flat])
                miss = truth - softmax(scores)
                step = np.zeros_like(weights)
                np.add.at(step, flat, miss[owner])
                weights += rate * step / np.sqrt(often * len(rows) ** 0.5) - 1e-4 * weights
        return cls(weights, agreement(beside), agreement(alike))

    def label(self, text: str, found: list[tuple[int, int]], given: list[int], entity: np.ndarray) -> np.ndarray:
        """The likeliest label of each mention; ``given`` fixes those that a pattern has found (else 0).

        The mentions of an entity are linked through one shared node, so any two are two steps apart. That node
        has the label of a mention that a pattern has found, which no number of doubtful ones outvotes.
        """
        own = np.array([self.weights[features(text, a, b)].sum(0) for a, b in found])
        known = np.flatnonzero(given)
        own[known] = -30.0
        own[known, np.array(given)[known]] = 0.0
        shared = np.zeros((entity.max() + 1, len(LABELS)))
        shared[entity[known]] = own[known]
        own = np.r_[own, shared]
        near = neighbours(found)
        one, two = np.r_[near, np.arange(len(found))], np.r_[near + 1, len(found) + entity]
        table = np.where((np.arange(len(one)) < len(near))[:, None, None], self.beside, self.alike)
        # Every link sends a message each way: from its sender's belief without what the link itself sent.
        sender, receiver = np.r_[one, two], np.r_[two, one]
        table = np.exp(np.concatenate([table, table.transpose(0, 2, 1)]))
        back = np.r_[len(one) : 2 * len(one), : len(one)]
        sent, belief, changed, rounds = np.zeros((len(sender), len(LABELS))), own, 1.0, 0
        while changed > 1e-3:
            cavity = belief[sender] - sent[back]
            new = np.log(np.exp(cavity - cavity.max(1, keepdims=True))[:, None, :] @ table)[:, 0]
            # Ever smaller steps make messages settle that would go on swinging around a loop.
            step = (new - new.mean(1, keepdims=True) - sent) * min(0.5, 20 / (rounds + 1))
            sent, changed, rounds = sent + step, np.abs(step).max(), rounds + 1
            belief = own.copy()
            np.add.at(belief, receiver, sent)
        return belief[: len(found)].argmax(1)


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


def agreement(pairs: list[tuple[int, int]]) -> np.ndarray:
    """Log ratio of how often two labels meet on a link to how often they would by chance."""
    n = len(LABELS)
    met = np.full((n, n), 0.5) + np.eye(n)
    np.add.at(met, tuple(np.array(pairs, int).reshape(-1, 2).T), 1)
    met = (met + met.T) / met.sum() / 2
    return np.log(met / np.outer(met.sum(1), met.sum(0)))


def mentions(text: str, spans: list[tuple[str, int, int]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Start and end of all that could be personal data, and the label of what a pattern has found (else 0):
    the patterns' ``spans``, and the tokens that don't overlap them."""
    held = sorted((a, b, LABELS.index(k)) for k, a, b in spans)
    reach = np.maximum.accumulate([0, *(b for _, b, _ in held)])
    starts = [a for a, _, _ in held]
    for m in TOKEN.finditer(text):
        end = m.start() + len(m.group().rstrip(".!?:"))
        if end > m.start() and reach[bisect_left(starts, end)] <= m.start():
            held.append((m.start(), end, 0))
    held.sort()
    return [(a, b) for a, b, _ in held], [label for _, _, label in held]


def neighbours(found: list[tuple[int, int]]) -> np.ndarray:
    """The mentions that the next one follows within 30 characters."""
    places = np.array(found, "i8").reshape(-1, 2)
    return np.flatnonzero(places[1:, 0] - places[:-1, 1] <= 30)


def entities(text: str, found: list[tuple[int, int]]) -> np.ndarray:
    """A number for each mention, the same for mentions of one entity: those that are equal or, with eight or
    more digits or an ``@``, equal but for separators."""
    numbers: dict[str, int] = {}
    of = []
    for start, end in found:
        token = text[start:end].lower()
        bare = re.sub(r"[^0-9a-z@]", "", token)
        of.append(numbers.setdefault(bare if "@" in bare or sum(map(str.isdigit, bare)) >= 8 else token, len(numbers)))
    return np.array(of, "i8")


def all_spans(text: str, field: SkipChainField) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The patterns' spans, and these with the ones that the field adds, by kind and start.

    The field adds a mention only with a label that a pattern gave to another mention of its entity.
    """
    base = pattern_spans(text)
    if not base:
        return base, base
    found, given = mentions(text, base)
    entity, known = entities(text, found), np.array(given)
    seen = set(zip(entity[known > 0].tolist(), known[known > 0].tolist()))
    if not np.isin(entity[known == 0], entity[known > 0]).any():
        return base, base
    labels = field.label(text, found, given, entity).tolist()
    added = [(LABELS[k], *found[i]) for i, k in enumerate(labels) if not given[i] and (entity[i], k) in seen]
    return base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))


def learn_field(documents: DataFrame, sample_size: int = 2000, piece: int = 20_000) -> SkipChainField:
    """Fits the field on about ``sample_size`` pieces of texts with a digit or an ``@``. A text is one piece, or
    several of ``piece`` characters, each as likely to be drawn as any other."""
    at = F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / piece).cast("int"))).alias("at")
    pieces = documents.where("length(text) > 0").select("doc_id", "text", at).select(
        F.xxhash64("doc_id", "at").alias("doc_id"), F.substring("text", F.col("at") * piece + 1, F.lit(piece)).alias("text")
    )
    sample = draw_sample(pieces.where("text rlike '[0-9@]'"), sample_size).orderBy("doc_id", "text")
    return SkipChainField.fit([r["text"] for r in sample.collect()])


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def personal_data_in(field: SkipChainField, documents: DataFrame) -> Callable[[str], Column]:
    """A column function: text to a struct of the counts and spans that ``find_personal_data`` describes."""
    shared = share(documents.sparkSession, field)

    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            rows = []
            for text in series:
                base, spans = all_spans(text or "", shared.value)
                kinds = [k for k, _, _ in base]
                rows.append((*map(kinds.count, KINDS), hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)))
            yield pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return F.pandas_udf(find, ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")


def mask(text: str, spans: str) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans merge into one."""
    out, at = [], 0
    for start, end, kind in sorted((int(a), int(b), k) for k, a, b in (s.split(":") for s in spans.split(",") if s)):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def find_personal_data(documents: DataFrame, field: SkipChainField) -> DataFrame:
    """``doc_id`` and, per document, ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` (what the patterns
    find), ``base_sha256`` (their spans) and ``spans`` (all spans, the field's included).

    Spans are kind:start:end in code points, end exclusive, by kind and start, joined by commas. A null
    text is an empty one, which has none. Repeated rows stay repeated.
    """
    return documents.select("doc_id", personal_data_in(field, documents)("text").alias("found")).select("doc_id", "found.*")


def mask_personal_data(documents: DataFrame, field: SkipChainField) -> DataFrame:
    """The documents with every span of personal data replaced by its kind in angle brackets.

    All rows and columns stay; ``n_chars`` follows the text. A null text stays null.
    """
    shared = share(documents.sparkSession, field)

    # One function finds and masks: a second one in the same task would need a Python worker of its own.
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([t and mask(t, joined(all_spans(t, shared.value)[1])) for t in texts], dtype=object)

    done = documents.select(F.struct(*documents.columns).alias("document"), masked("text").alias("masked"))
    replaced = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return done.select(*(replaced.get(c, F.col("document")[c]).alias(c) for c in documents.columns))
