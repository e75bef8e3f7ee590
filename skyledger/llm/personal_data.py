"""Personal data in text: patterns with checks, and a skip-chain random field.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern and check.  Weaker mentions (a phone number without its plus sign, a
card number in another grouping, the bare name of an address) are decided
together: tokens next to each other, and repeated or similar tokens anywhere in
the document, share potentials, and loopy message passing settles one
consistent labelling per document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Log-odds of each kind against "no personal data" for a weak mention alone.
WEAK_PRIOR = -2.0
#: Log-odds that a checked pattern is what its pattern says.
CHECKED_PRIOR = 6.0
#: Strength of agreement between repeated or similar tokens, and between
#: neighbours in the chain.
SKIP_WEIGHT = 3.0
CHAIN_WEIGHT = 0.1
MESSAGE_ROUNDS = 10

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_WEAK_NUMBER = re.compile(r"[0-9]++(?:(?:[\x20.-]|\)[\x20-]?|[\x20-]?\()[0-9]++)*")

Span = tuple[int, int]


def luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0") or "0"
    return len(digits) < 4 and int(digits) <= 255


def emails(text: str) -> list[Span]:
    """Spans of addresses, found from each ``@`` outwards in linear time."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, end))
        floor = max(end, at + 1)
        end, at = floor if not domain else end, text.find("@", floor)
    return found


def checked_spans(text: str) -> dict[str, list[Span]]:
    """Spans of each kind: leftmost matches that do not overlap and pass."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    found["email"] = emails(text)
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0]) if len(m[0]) >= 13 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            found["card"].append(m.span())
    if "." in text:
        found["ip"] = [m.span() for m in _IP.finditer(text) if all(_at_most_255(p) for p in m[0].split("."))]
    if "+" in text:
        found["phone"] = [m.span() for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def _likeness_keys(token: str, kind: str | None) -> list[str]:
    """Tokens that share a key are repeated or similar mentions."""
    if kind == "email" or kind is None and not token[:1].isdigit():
        return [token.partition("@")[0].lower()]
    digits = _NOT_DIGIT.sub("", token)
    if kind == "ip" or kind is None and _IP.fullmatch(token):
        return [".".join(str(int(p or 0)) if len(p) < 9 else p for p in token.split("."))]
    return [digits, "end" + digits[-9:]] if len(digits) > 9 else [digits]


def linked_mentions(text: str, checked: dict[str, list[Span]]) -> list[tuple[str, int, int]]:
    """Weak mentions that the document as a whole labels as personal data.

    Groups of similar tokens exchange messages through one hub each, so a token
    repeated thousands of times costs thousands of messages, not their square.
    """
    sure = [(start, end, k) for k, kind in enumerate(KINDS) for start, end in checked[kind]]
    if not sure:
        return []
    names = {text[s:e].partition("@")[0] for s, e in checked["email"]}
    names = {n for n in names if len(n) >= 6 and not n.isdigit()}
    weak = [m.span() for m in _WEAK_NUMBER.finditer(text) if len(_NOT_DIGIT.sub("", m[0])) >= 7]
    if names:
        words = re.compile(r"(?<![A-Za-z0-9._%+-])(?:" + "|".join(map(re.escape, sorted(names, key=len, reverse=True))) + r")(?![A-Za-z0-9_%+@-])")
        weak += [m.span() for m in words.finditer(text)]
    taken = sorted((s, e) for s, e, _ in sure)
    starts, ends = np.array([s for s, _ in taken]), np.maximum.accumulate([e for _, e in taken])
    free = [(s, e) for s, e in weak if (i := np.searchsorted(starts, e)) == 0 or ends[i - 1] <= s]
    if not free:
        return []
    tokens = sorted([(s, e, k) for s, e, k in sure] + [(s, e, -1) for s, e in free])
    n, labels = len(tokens), len(KINDS) + 1
    unary = np.zeros((n, labels))
    keys: dict[str, int] = {}
    member, hub = [], []
    for i, (s, e, k) in enumerate(tokens):
        unary[i, 1:] = WEAK_PRIOR if k < 0 else -CHECKED_PRIOR
        if k >= 0:
            unary[i, k + 1] = CHECKED_PRIOR
        for key in _likeness_keys(text[s:e], KINDS[k] if k >= 0 else None):
            member.append(i)
            hub.append(keys.setdefault(key, len(keys)))
    member, hub = np.array(member), np.array(hub)

    def soften(belief: np.ndarray, weight: float) -> np.ndarray:
        """Message over an edge that favours equal labels by ``weight``."""
        belief = belief - belief.max(axis=1, keepdims=True)
        p = np.exp(belief)
        return np.log(p * (np.exp(weight) - 1) + p.sum(axis=1, keepdims=True))

    to_token = np.zeros((len(member), labels))
    left, right = np.zeros((n, labels)), np.zeros((n, labels))
    for _ in range(MESSAGE_ROUNDS):
        skips = np.zeros((n, labels))
        np.add.at(skips, member, to_token)
        belief = unary + skips + left + right
        to_hub = soften(belief[member] - to_token, SKIP_WEIGHT)
        hubs = np.zeros((len(keys), labels))
        np.add.at(hubs, hub, to_hub)
        to_token = soften(hubs[hub] - to_hub, SKIP_WEIGHT)
        to_token -= to_token.max(axis=1, keepdims=True)
        ahead, back = soften(belief - left, CHAIN_WEIGHT), soften(belief - right, CHAIN_WEIGHT)
        right[:-1], left[1:] = ahead[1:], back[:-1]
    skips = np.zeros((n, labels))
    np.add.at(skips, member, to_token)
    best = (unary + skips + left + right).argmax(axis=1)
    return [(KINDS[b - 1], s, e) for (s, e, k), b in zip(tokens, best, strict=True) if k < 0 and b]


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data of every row: the key, counts, base digest and all spans.

    Columns: ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256``
    (over ``kind:start:end`` of the checked spans, by kind and start) and
    ``spans`` (checked spans, then linked mentions, in the same order).
    Positions count code points.  NULL text counts as empty; every row gives
    one row, repeats included, and other columns are not read.
    """
    kind_of_key = docs.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for body in batch["text"]:
                checked = checked_spans(body)
                base = [(kind, s, e) for kind in KINDS for s, e in checked[kind]]
                every = sorted(base + linked_mentions(body, checked), key=lambda x: (KINDS.index(x[0]), x[1]))
                listed = [",".join(f"{k}:{s}:{e}" for k, s, e in spans) for spans in (base, every)]
                rows.append([*(len(checked[kind]) for kind in KINDS), hashlib.sha256(listed[0].encode()).hexdigest(), listed[1]])
            out = pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])
            out.insert(0, "key", batch["key"].to_numpy())
            yield out

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    narrow = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return narrow.mapInPandas(scan, f"key {kind_of_key}, {counts}, base_sha256 string, spans string").withColumnRenamed("key", key)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
