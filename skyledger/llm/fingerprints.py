"""Document fingerprints by a randomised edit embedding.

Two pointers that walk two texts with the same random decisions (stay or move
on, drawn for each step and character) fall into step again soon after an edit.
So the texts' edit distance becomes a Hamming distance between what the walks
read.  A fingerprint keeps samples of the walk, densest at its start and spread
evenly within each doubling of its length, so long and short texts compare.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import near_copies

#: Samples of the walk in each doubling of its length; each is one hex digit.
SAMPLES = 32
_FIRST_LEVEL = 5
_PERIOD = 8192
#: Steps between two looks at which walks have ended; texts are set this far apart.
_PAUSE = 16
#: Characters walked side by side; bounds a task's memory.
_GROUP_CHARS = 8_000_000
_HEX = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)
_PAD = ord(".")


def _walk_table() -> np.ndarray:
    """Shared decisions: one bit for each step (by period) and character class."""
    return np.random.default_rng(20240101).integers(0, 2, (_PERIOD, 256), dtype=np.int64)


def _sampled_steps(levels: int) -> dict[int, int]:
    """Step of the walk -> place in the fingerprint, up to ``2 ** levels`` steps."""
    rng = np.random.default_rng(7)
    steps = list(range(1 << _FIRST_LEVEL))
    for level in range(_FIRST_LEVEL, levels):
        steps += [(1 << level) + int(i) for i in np.sort(rng.choice(1 << level, SAMPLES, replace=False))]
    return {step: place for place, step in enumerate(steps)}


def fingerprint_texts(texts: list[str]) -> list[str]:
    """Fingerprints of many texts; an empty text has the fingerprint ``-``.

    Texts are walked side by side, in groups of similar length, so that each
    step of the walk is one array operation.
    """
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    out, group, size = ["-"] * len(texts), [], 0
    for i in order:
        if group and size + len(texts[i]) > _GROUP_CHARS:
            _walk([texts[j] for j in group], group, out)
            group, size = [], 0
        if texts[i]:
            group.append(i)
            size += len(texts[i]) + _PAUSE
    if group:
        _walk([texts[j] for j in group], group, out)
    return out


def _walk(texts: list[str], places: list[int], out: list[str]) -> None:
    """Fingerprints of non-empty texts, longest first, into ``out[places]``."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(lengths + _PAUSE) - _PAUSE
    gap = "\0" * _PAUSE
    codes = np.frombuffer((gap.join(texts) + gap).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    classes = ((codes * np.uint32(2654435761)) >> np.uint32(24)).astype(np.uint8)
    seen = codes * np.uint32(2246822519)
    seen[:-1] ^= codes[1:] * np.uint32(3266489917)
    seen[:-2] ^= codes[2:] * np.uint32(668265263)
    seen = _HEX[(seen * np.uint32(2654435761)) >> np.uint32(28)]
    seen[(ends[:, None] + np.arange(_PAUSE)).ravel()] = _PAD
    table, steps = _walk_table(), _sampled_steps(int(8 * lengths[0] + 64).bit_length())
    prints = np.full((len(texts), len(steps)), _PAD, dtype=np.uint8)
    rows, at, stop, step = np.arange(len(texts)), ends - lengths, ends, 0
    while len(at):
        for step in range(step, step + _PAUSE):
            place = steps.get(step)
            if place is not None:
                prints[rows, place] = seen[at]
            at += table[step % _PERIOD][classes[at]]
        step += 1
        on = at < stop
        if not on.all():
            rows, at, stop = rows[on], at[on], stop[on]
    for row, i in zip(prints, places, strict=True):
        out[i] = row.tobytes().rstrip(b".").decode()


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """Share of the longer walk on which two fingerprints agree, from 0 to 1.

    Each sample counts for the steps it stands for; agreement by chance (one in
    sixteen) is taken off.  Two empty texts are alike, an empty one and another
    are not.
    """
    width = max(map(len, [*left, *right]), default=1)
    a, b = (np.frombuffer("".join(x.ljust(width, ".") for x in side).encode(), dtype=np.uint8).reshape(-1, width) for side in (left, right))
    place = np.arange(width)
    weight = np.where(place < 1 << _FIRST_LEVEL, 1.0, 2.0 ** ((place - (1 << _FIRST_LEVEL)) // SAMPLES + _FIRST_LEVEL) / SAMPLES)
    both = ((a != _PAD) | (b != _PAD)) @ weight
    share = ((a == b) & (a != _PAD)) @ weight / np.maximum(both, 1e-9)
    return np.where(share >= 1, 1.0, np.clip((share - 1 / 16) * 16 / 15, 0, 1))


def with_following(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal documents so that each meets the next one by descending key.

    Returns ``part``, ``key``, ``text`` and ``guest``, in ranges of the key and
    in descending order within each; a range ends with the first document of
    the following range as its guest, and the last range with the very first
    document.  NULL keys come last, repeated keys by text.
    """
    spark = docs.sparkSession
    place = F.coalesce(F.col(key).cast("double"), F.lit(float("-inf")))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), place.alias("place"))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    inner = rows.where("key is not null").approxQuantile("place", [i / parts for i in range(1, parts)], 0.1 / parts)
    dealt = Bucketizer(splits=[float("-inf"), *sorted({x for x in inner if np.isfinite(x)} or {0.0}), float("inf")],
                       inputCol="place", outputCol="part").transform(rows)
    tops = dealt.groupBy("part").agg(F.max("place").alias("place")).orderBy("part").collect()
    guests = [(top.place, host.part) for top, host in zip(tops, [*tops[1:], *tops[:1]], strict=True)]
    visits = spark.createDataFrame(guests, "place double, host double").groupBy("place").agg(F.collect_list("host").alias("hosts"))
    own = F.array(F.struct("part", F.lit(False).alias("guest")))
    away = F.transform(F.coalesce("hosts", F.array().cast("array<double>")), lambda h: F.struct(h.alias("part"), F.lit(True).alias("guest")))
    return (
        dealt.join(F.broadcast(visits), "place", "left")
        .select("key", "text", F.explode(F.concat(own, away)).alias("to")).select("to.part", "key", "text", "to.guest")
        .repartition("part").sortWithinPartitions("part", "guest", F.col("key").desc_nulls_last(), "text")
    )


def fingerprint_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document, its edited text and compare with the next.

    The edited text replaces the last third of the characters by the beginning
    of the next document in descending order of the key.  NULL text counts as
    empty.  One row comes out for each row; other columns are not read.
    """
    kind = docs.schema[key].dataType.simpleString()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = list(zip(batch["part"], batch["key"], batch["text"], batch["guest"], strict=True))
            rows = [held, *rows] if held else rows
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if a[0] == b[0] and not a[3]]
            held = rows[-1]
            yield _compared([a[1] for a, _ in pairs], [a[2] for a, _ in pairs], [b[2] for _, b in pairs])

    return with_following(docs, key, text).mapInPandas(
        compare, f"key {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double").withColumnRenamed("key", key)


def _compared(keys: list, texts: list[str], following: list[str]) -> pd.DataFrame:
    cuts = [len(t) // 3 for t in texts]
    edited = [t[:len(t) - cut] + after[:cut] for t, after, cut in zip(texts, following, cuts, strict=True)]
    prints = fingerprint_texts(texts + following[-1:])
    changed = fingerprint_texts(edited)
    own = prints[:len(texts)]
    after = [prints[i + 1] if i + 1 < len(texts) and following[i] is texts[i + 1] else None for i in range(len(texts))]
    missing = [i for i, x in enumerate(after) if x is None]
    for i, x in zip(missing, fingerprint_texts([following[i] for i in missing]), strict=True):
        after[i] = x
    return pd.DataFrame({
        "key": pd.Series(keys, dtype=object), "n_chars": [len(t) for t in texts],
        "edited_sha256": [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited],
        "fingerprint": own, "edited_fingerprint": changed,
        "near_edited": likeness(own, changed), "near_next": likeness(own, after)})


def _band_keys(bands: int, digits: int) -> Column:
    """Keys of ``bands`` draws from each of the walk's last doublings.

    The last five doublings hold nearly all that likeness weighs, so fingerprints
    that are alike agree there.  Each draw stays within a quarter of a doubling:
    one common passage is enough.
    """
    rng, window = np.random.default_rng(11), max(SAMPLES // 4, digits)
    starts = [i % (SAMPLES // window) * window for i in range(bands)]
    draws = [(start, start + np.sort(rng.choice(window, digits, replace=False))) for start in starts]
    length = F.length("fingerprint")
    last = F.floor((length - 1) / SAMPLES).cast("int")

    def keys(level: Column) -> Column:
        # A text too short for one window is keyed by what it has.
        return F.array(*[F.when((level * SAMPLES + start + window <= length) | ((level == 0) & F.lit(start == 0)), F.xxhash64(
            level, F.lit(i), *[F.substring("fingerprint", level * SAMPLES + int(p) + 1, F.lit(1)) for p in places]))
            for i, (start, places) in enumerate(draws)])

    return F.filter(F.flatten(F.transform(F.sequence(F.greatest(last - 4, F.lit(0)), last), keys)), lambda key: key.isNotNull())


def near_prints(prints: DataFrame, least: float = 0.8, bands: int = 16, digits: int = 5) -> DataFrame:
    """Link documents whose fingerprints are alike: ``doc_id``, ``near_id``, ``likeness``.

    ``prints`` holds ``doc_id`` and ``fingerprint``.  Equal fingerprints link to
    their smallest id, which stands for them.  Equal samples in one of ``bands``
    draws from a doubling of the walk make candidates.  They first meet two
    others of their bucket, then all that no links connect them with yet.
    Empty texts link to none.
    """
    filled = prints.where("fingerprint <> '-'").select("doc_id", "fingerprint")
    texts = filled.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).checkpoint()
    equal = filled.join(texts, "fingerprint").where("doc_id <> id").select("doc_id", F.col("id").alias("near_id"), F.lit(1.0).alias("likeness"))
    shared = near_copies.shared_buckets(texts.select("id", _band_keys(bands, digits).alias("bands"))).checkpoint()

    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(likeness(list(a), list(b)))

    def linked(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.toDF("a_print", "a"), "a").join(texts.toDF("b_print", "b"), "b")
        return both.select("b", "a", alike("a_print", "b_print").alias("likeness")).where(F.col("likeness") >= least)

    first = linked(near_copies.hub_pairs(shared)).checkpoint()
    classes = near_copies.linked_classes(first.select("a", "b").union(first.select("b", "a")))
    return equal.distinct().union(first).union(linked(near_copies.pairs_between_classes(shared, classes)))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return fingerprint_with_edits(spark.read.parquet(f"{folder}/documents.parquet"))
