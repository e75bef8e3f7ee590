"""Near-duplicate documents by MinHash with darts over word shingles.

Equal texts are one document from the start.  Each distinct text is a set of
five-word shingles.  Darts fall on a plane of element weight and rank,
the same darts for every document; the earliest dart inside a document's region
is kept for each coordinate.  Documents that agree on a band of coordinates are
candidates, the exact share of common shingles decides, and links make classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SIZE = 20, 4
#: Characters of text read side by side; bounds a task's memory.
BLOCK = 250_000
#: 64-bit words of a parity map.
MAP_WORDS = 16
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingles(texts: list[str], words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and count of every distinct shingle of each text.

    Words are runs without ASCII white space.  A text with fewer words is one
    shingle; a text without words has none.
    """
    data = [t.encode("utf-8", "surrogatepass") + b" " for t in texts]
    raw = np.frombuffer(b"".join(data), dtype=np.uint8)
    ends = np.cumsum([len(d) for d in data])
    inside = (raw != 32) & ((raw < 9) | (raw > 13))
    first = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    last = np.flatnonzero(inside & ~np.concatenate([inside[1:], [False]]))
    # A word's hash is the difference of running sums, made independent of its place.
    power = np.cumprod(np.full(1 << 16, _ODD, dtype=np.uint64))
    marks = np.concatenate([[0], first, [len(raw)]])
    place = np.arange(len(raw)) - np.repeat(marks[:-1], np.diff(marks))
    letters = np.where(inside, (raw.astype(np.uint64) + np.uint64(1)) * power[place & 0xFFFF], np.uint64(0))
    word = _mix(np.add.reduceat(letters, first) + (last - first).astype(np.uint64))
    owner = np.searchsorted(ends, first, side="right")
    counts = np.bincount(owner, minlength=len(texts))
    starts = np.cumsum(counts) - counts
    size = np.minimum(counts, words)
    gram = np.zeros(len(word), dtype=np.uint64)
    left = (starts + counts)[owner] - np.arange(len(word))
    for k in range(words):
        on = np.flatnonzero((left > k) & (k < size[owner]))
        gram[on] = _mix(gram[on] * _ODD + word[on + k])
    whole = left >= size[owner]
    gram, owner = gram[whole], owner[whole]
    order = np.lexsort((gram, owner))
    gram, owner = gram[order], owner[order]
    new = np.concatenate([[True], (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])])
    at = np.flatnonzero(new)
    return gram[at], owner[at], np.diff(np.concatenate([at, [len(gram)]]))


#: Darts in a cell of the plane, by probability: Poisson with mean 1.
_DARTS = np.cumsum([np.exp(-1) / np.prod(np.arange(1.0, n + 1)) for n in range(8)])


def dart_signatures(element: np.ndarray, owner: np.ndarray, weight: np.ndarray, sets: int, size: int) -> np.ndarray:
    """Weighted MinHash of many sets at once: ``sets`` rows of ``size`` values.

    Every element has a column of unit cells: weight upwards, rank to the right.
    Each cell holds a few darts with a weight, a rank and a coordinate, all drawn
    from the hash of element and cell.  A set reads ranks up to about
    ``size * log(size)`` divided by its total weight, which fills every
    coordinate; in the rare case that one stays empty it reads twice as far.
    """
    total = np.bincount(owner, weights=weight, minlength=sets)
    reach = size * (np.log(size) + 4) / np.maximum(total, 1e-9)
    best = np.full(sets * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    todo = np.flatnonzero(total > 0)
    read = np.zeros(sets)
    while len(todo):
        on = np.zeros(sets, dtype=bool)
        on[todo] = True
        use = np.flatnonzero(on[owner])
        high, low = np.ceil(weight[use]).astype(np.int64), np.floor(read[owner[use]]).astype(np.int64)
        wide = np.ceil(reach[owner[use]]).astype(np.int64) - low
        cells = high * wide
        row = np.repeat(use, cells)
        k = np.arange(len(row)) - np.repeat(np.cumsum(cells) - cells, cells)
        across = np.repeat(wide, cells)
        level, column = k // across, k % across + np.repeat(low, cells)
        seed = _mix(element[row] + _mix((level.astype(np.uint64) << np.uint64(32)) + column.astype(np.uint64) + _ODD))
        darts = np.searchsorted(_DARTS, (seed >> np.uint64(11)) * 2.0**-53)
        for n in range(int(darts.max(initial=0))):
            hit = np.flatnonzero(darts > n)
            dart = _mix(seed[hit] + np.uint64((n + 1) * int(_ODD) % (1 << 64)))
            up = level[hit] + (dart & np.uint64(0xFFFF)) * 2.0**-16
            rank = column[hit] + (dart >> np.uint64(16) & np.uint64(0xFFFFFF)) * 2.0**-24
            own = owner[row[hit]]
            inside = np.flatnonzero((up < weight[row[hit]]) & (rank < reach[own]))
            place = own[inside] * size + (dart[inside] >> np.uint64(40)).astype(np.int64) % size
            value = (rank[inside] * 2.0**24).astype(np.uint64) << np.uint64(22) | _mix(dart[inside]) >> np.uint64(42)
            np.minimum.at(best, place, value)
        full = (best.reshape(sets, size)[todo] != np.iinfo(np.uint64).max).all(axis=1)
        todo = todo[~full]
        read[todo], reach[todo] = np.floor(reach[todo]), reach[todo] * 2
    return best.reshape(sets, size)


def _blocks(texts: list[str]) -> Iterator[tuple[int, int]]:
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size > BLOCK:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def band_keys(texts: DataFrame, bands: int = BANDS, rows: int = BAND_SIZE) -> DataFrame:
    """``id``, ``digest`` and ``bands``, one hash a band, of every text with words.

    Every distinct shingle weighs the same, as in the comparison that decides;
    so a text and its repeated self are candidates.
    """
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low, high in _blocks(list(batch["text"])):
                element, owner, _ = shingles(list(batch["text"].iloc[low:high]))
                signature = dart_signatures(element, owner, np.ones(len(element)), high - low, bands * rows)
                keys = np.zeros((high - low, bands), dtype=np.uint64)
                for r in range(rows):
                    keys = _mix(keys * _ODD + signature[:, r::rows])
                keys = _mix(keys + np.arange(bands, dtype=np.uint64)).view(np.int64)
                filled = np.flatnonzero(np.bincount(owner, minlength=high - low))
                yield pd.DataFrame({"id": batch["id"].to_numpy()[low:high][filled], "digest": batch["digest"].to_numpy()[low:high][filled],
                                    "bands": list(keys[filled])})

    return texts.mapInPandas(sign, "id long, digest string, bands array<long>")


def linked_classes(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``id`` and ``class_id``, the smallest id that links lead to, of linked texts.

    ``links`` holds ``a`` and ``b`` in both directions; ``known`` holds the
    classes that part of the links made before.  Every round takes the smallest
    class among a text's neighbours and then that class's own class, so chains
    halve; each round is written to the shared checkpoint folder.
    """
    state = links.select(F.col("a").alias("id")).distinct()
    if known is None:
        state = state.withColumn("class_id", F.col("id"))
    else:
        state = state.join(known, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
    state = state.checkpoint()
    while True:
        near = links.join(state, F.col("b") == F.col("id")).groupBy("a").agg(F.min("class_id").alias("near"))
        lower = state.join(near, F.col("id") == F.col("a"), "left").select(
            "id", F.col("class_id").alias("old"), F.least("class_id", "near").alias("class_id"))
        lower = lower.checkpoint()
        jump = lower.select(F.col("id").alias("class_id"), F.col("class_id").alias("root"))
        moved = lower.join(jump, "class_id").select("id", F.col("root").alias("class_id"), (F.col("root") < F.col("old")).alias("moved"))
        moved = moved.checkpoint()
        state = moved.select("id", "class_id")
        if not moved.where("moved").head(1):
            return state


def shared_buckets(banded: DataFrame) -> DataFrame:
    """``id``, ``band`` and ``n`` for every bucket that holds ``n`` > 1 texts."""
    rows = banded.select("id", F.explode("bands").alias("band"))
    sizes = rows.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    return rows.join(sizes, "band").select("id", "band", "n")


def hub_pairs(shared: DataFrame) -> DataFrame:
    """First pairs ``a``, ``b`` of texts to compare.

    In each bucket of a band, every text meets two others: the smallest id and
    the text that shares most buckets with others, the centre of a group of
    edited copies.  A large group so costs a few pairs for each member.
    """
    weight = shared.groupBy("id").agg(F.sum(F.log("n")).alias("weight"))
    ranked = shared.join(weight, "id")
    hubs = ranked.groupBy("band").agg(F.min("id").alias("low"), F.max(F.struct("weight", "id"))["id"].alias("centre"))
    pairs = shared.join(hubs, "band").select("id", F.explode(F.array("low", "centre")).alias("hub")).where("id <> hub")
    return pairs.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()


def pairs_between_classes(shared: DataFrame, classes: DataFrame, sets: DataFrame | None = None, least: float = SIMILARITY) -> DataFrame:
    """Pairs ``a``, ``b`` that share a bucket but no class yet and may be similar.

    Only they can still join classes.  The largest class of a bucket is never
    paired with itself.  The other pairs are not written out but tested inside
    the join: places where two parity maps differ never outnumber the shingles
    that only one of the texts has, so a pair with too many of them cannot be
    similar.  Maps tell dissimilar texts apart up to about two thousand words;
    longer ones pass and are compared in full.  Without ``sets`` all pairs pass.
    """
    placed = shared.join(classes, "id", "left").select("id", "band", F.coalesce("class_id", "id").alias("class_id"))
    sizes = placed.groupBy("band", "class_id").agg(F.count("*").alias("n"))
    main = sizes.groupBy("band").agg(F.max(F.struct("n", "class_id"))["class_id"].alias("main"), F.count("*").alias("classes"))
    mixed = placed.join(main.where("classes > 1"), "band").checkpoint()
    mixed = mixed.join(mixed.groupBy("id").agg(F.collect_list("band").alias("bands")), "id")
    may_be_similar, tested = F.lit(True), []
    if sets is not None:
        mixed = mixed.join(sets.select("id", "parity", F.size("grams").alias("size")), "id")
        apart = sum((F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("one_parity")[i])) for i in range(MAP_WORDS)), F.lit(0))
        may_be_similar = apart <= (F.col("size") + F.col("one_size")) * ((1 - least) / (1 + least)) + 1e-6
        tested = ["parity", "size"]
    mixed = mixed.checkpoint()
    outside = mixed.where("class_id <> main").select(
        "band", F.col("id").alias("one"), *[F.col(c).alias(f"one_{c.removesuffix('_id')}") for c in ("class_id", "bands", *tested)])
    # Two texts meet in the first bucket they share; outside the largest class, from the smaller id.
    other = F.expr("class_id <> one_class and (class_id = main or one < id)")
    pairs = outside.join(mixed, "band").where(other & may_be_similar & F.expr("band = array_min(array_intersect(bands, one_bands))"))
    return pairs.select(F.least("one", "id").alias("a"), F.greatest("one", "id").alias("b"))


def shingle_sets(texts: DataFrame) -> DataFrame:
    """``id``, ``grams``, the sorted hashes of each text's distinct shingles, and ``parity``.

    A bit of the parity map tells whether an odd number of hashes falls on it.
    """
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low, high in _blocks(list(batch["text"])):
                gram, owner, _ = shingles(list(batch["text"].iloc[low:high]))
                small = (gram >> np.uint64(32)).astype(np.uint32).view(np.int32)
                parts = [np.unique(p) for p in np.split(small, np.searchsorted(owner, np.arange(1, high - low)))]
                odd = [np.bincount(p & 64 * MAP_WORDS - 1, minlength=64 * MAP_WORDS) & 1 for p in parts]
                yield pd.DataFrame({"id": batch["id"].to_numpy()[low:high], "grams": parts,
                                    "parity": [np.packbits(o.astype(np.uint8)).view(np.int64) for o in odd]})

    return texts.mapInPandas(collect, "id long, grams array<int>, parity array<long>").dropDuplicates(["id"])


def similar_pairs(sets: DataFrame, pairs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The pairs whose texts share at least ``least`` of their distinct shingles.

    Spark compares the sets itself: no batches of them are copied to Python.
    """
    left, right = (sets.select(F.col("id").alias(x), F.col("grams").alias(f"{x}_grams")) for x in "ab")
    # Sets whose sizes differ too much cannot be similar; this spares their comparison.
    alike = F.least("a_size", "b_size") >= F.greatest("a_size", "b_size") * least
    sizes = sets.select("id", F.size("grams").alias("size"))
    near = pairs.join(sizes.toDF("a", "a_size"), "a").join(sizes.toDF("b", "b_size"), "b").where(alike).select("a", "b")
    both = F.size(F.array_intersect("a_grams", "b_grams"))
    either = F.size("a_grams") + F.size("b_grams") - both
    return near.join(left, "a").join(right, "b").where(both / F.greatest(either, F.lit(1)) >= least).select("a", "b")


def near_copy_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """Class of every document: the key, ``class_id`` and ``links``.

    ``class_id`` is the smallest key among the near copies that links of at
    least ``least`` similarity connect; a document without copies is its own
    class.  ``links`` counts the compared texts that a document's text is
    similar to.  Equal texts share a class even without words, except that NULL
    and empty texts stay alone.  Keys are integers; of rows that repeat a
    key and differ in text, one stands for all in comparisons.
    """
    digest = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    members = docs.select(F.col(key).cast("long").alias("key"), digest.alias("digest"), (F.coalesce(F.length(text), F.lit(0)) == 0).alias("empty"))
    members = members.checkpoint()
    first = members.where("not empty").groupBy("digest").agg(F.min("key").alias("id")).checkpoint()
    texts = docs.select(F.col(key).cast("long").alias("id"), digest.alias("digest"), F.col(text).alias("text")).where("text <> ''")
    # Signatures are made where the texts lie; only the small result is shuffled.
    banded = band_keys(texts).join(first, ["id", "digest"], "left_semi").dropDuplicates(["id"]).checkpoint()
    shared = shared_buckets(banded).checkpoint()
    wanted = shared.select("id").distinct().join(banded, "id").select("id", "digest")
    sets = shingle_sets(texts.join(wanted, ["id", "digest"], "left_semi")).checkpoint()
    links = similar_pairs(sets, hub_pairs(shared), least).checkpoint()
    classes = linked_classes(links.union(links.select("b", "a")).toDF("a", "b"))
    links = links.union(similar_pairs(sets, pairs_between_classes(shared, classes, sets, least), least)).distinct().checkpoint()
    both = links.union(links.select("b", "a")).toDF("a", "b")
    degree = both.groupBy(F.col("a").alias("id")).agg(F.count("*").alias("links"))
    classes = linked_classes(both, classes).join(degree, "id")
    own = first.join(classes, "id", "left").select("digest", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    return members.withColumn("digest", F.when(~F.col("empty"), F.col("digest"))).join(own, "digest", "left").select(
        F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class of near copies: the one with the smallest id."""
    found = near_copy_classes(docs)
    gone = found.where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies of every document."""
    return near_copy_classes(spark.read.parquet(f"{folder}/documents.parquet"))
