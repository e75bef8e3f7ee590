"""Product quantisation of vectors: short codes from small learnt codebooks.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry in its position's codebook.  The search for it follows LAESA: the
distance of every part to a few fixed pivots is computed once.  In each round the
entries' own distances to the pivots then bound how near they can be, so entries
are tried from the smallest bound on and most are never compared.  All
comparisons that decide are exact, on whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Steps into which a component of 1 is divided.
SCALE = 256
#: Pivots of each part position.
PIVOTS = 3
#: Largest size of a component; beyond it, distances would not fit the result.
LARGEST = float(1 << 18)
#: Vectors compared side by side.
BLOCK = 20_000


def whole_parts(vectors: list[np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """Whole-number components by vector, part and place in the part."""
    table = np.array(vectors, dtype=np.float64).reshape(-1, *shape)
    if np.abs(table).max(initial=0) > LARGEST:
        raise ValueError(f"vector components beyond {LARGEST:.0f} cannot be coded")
    return np.floor(table * SCALE).astype(np.int64)


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries far from each other, for each part position: position, pivot, place."""
    chosen = entries[:, :1]
    for _ in range(min(count, entries.shape[1]) - 1):
        gaps = ((entries[:, :, None] - chosen[:, None]) ** 2).sum(axis=3).min(axis=2)
        chosen = np.concatenate([chosen, entries[np.arange(len(entries)), gaps.argmax(axis=1)][:, None]], axis=1)
    return chosen


def pivot_distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each part to its position's pivots: vector, position, pivot."""
    return np.sqrt(((parts[:, :, None] - pivots) ** 2).sum(axis=3)).astype(np.float32)


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, entry_to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part of one position, and its squared distance.

    Ties go to the smaller entry number.
    """
    apart = np.abs(to_pivots[:, None] - entry_to_pivots)
    # Pivot distances are rounded; a little less keeps the bound below the distance.
    slack = (to_pivots[:, None] + entry_to_pivots) * np.float32(1e-6)
    bound = np.maximum(apart - slack, 0).max(axis=2).astype(np.float64) ** 2 * (1 - 1e-6)
    order = bound.argsort(axis=1)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    entry = np.full(len(parts), len(entries))
    open_rows = np.arange(len(parts))
    for rank in range(len(entries)):
        tried = order[open_rows, rank]
        near = bound[open_rows, tried] <= best[open_rows]
        open_rows, tried = open_rows[near], tried[near]
        if not len(open_rows):
            break
        distance = ((parts[open_rows] - entries[tried]) ** 2).sum(axis=1)
        better = (distance < best[open_rows]) | ((distance == best[open_rows]) & (tried < entry[open_rows]))
        best[open_rows[better]], entry[open_rows[better]] = distance[better], tried[better]
    return entry, best


def _assign(batch: pd.DataFrame, shape: tuple[int, ...], entries: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Parts, entry numbers and squared distances of some vectors at a time."""
    own = pivot_distances(entries.transpose(1, 0, 2), pivots)
    for low in range(0, len(batch), BLOCK):
        block = batch.iloc[low:low + BLOCK]
        parts = np.frombuffer(b"".join(block["parts"]), dtype=np.int32).reshape(-1, *shape).astype(np.int64)
        far = np.frombuffer(b"".join(block["far"]), dtype=np.float32).reshape(len(block), shape[0], -1)
        found = [nearest_entries(parts[:, i], far[:, i], entries[i], own[:, i]) for i in range(shape[0])]
        yield parts, np.column_stack([f[0] for f in found]), np.column_stack([f[1] for f in found])


def _learn_round(measured: DataFrame, shape: tuple[int, ...], entries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Move every entry to the mean of the parts nearest to it, rounded down."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((*entries.shape[:2], shape[1] + 1), dtype=np.int64)
        for batch in batches:
            for parts, entry, _ in _assign(batch, shape, entries, pivots):
                for i in range(shape[0]):
                    np.add.at(sums[i], entry[:, i], np.concatenate([parts[:, i], np.ones((len(parts), 1), dtype=np.int64)], axis=1))
        yield pd.DataFrame({"slot": np.arange(sums.size), "value": sums.ravel()})

    # One number for each component of the codebooks, however many vectors there are.
    added = measured.mapInPandas(add, "slot int, value long").groupBy("slot").agg(F.sum("value").alias("value")).toPandas()
    sums = np.zeros((*entries.shape[:2], shape[1] + 1), dtype=np.int64)
    sums.ravel()[added["slot"]] = added["value"]
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), entries)


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Code every vector; returns the coded rows and the codebooks.

    The rows hold the key, the label, ``code`` (the entry of each part) and
    ``error`` (squared distance between the vector and its coded form, in steps
    of 1/256).  The codebooks hold whole numbers by part, entry and place.

    Codebooks start from the vectors with the smallest keys (of rows that repeat
    a key, the smaller vectors first), with fewer entries where fewer vectors
    exist.  Left out are rows without a vector, with a NULL or non-finite
    component, or with another length than the vector of the smallest key; that
    length must be a multiple of ``parts``.  Without any vector the result is
    empty.  The vectors' whole numbers and pivot distances are kept in the shared
    checkpoint folder, which all rounds read.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    rows = vectors.where(sound).select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    smallest = F.col("key").asc_nulls_last(), F.col("vector")
    lead = rows.orderBy(*smallest).first()
    rows = rows.where(F.size("vector") == (len(lead["vector"]) if lead else 0))
    first = rows.orderBy(*smallest).limit(entries).collect()
    shape = parts, len(lead["vector"]) // parts if lead else 1
    codebooks = whole_parts([r["vector"] for r in first], shape).transpose(1, 0, 2)
    pivots = choose_pivots(codebooks)

    @F.pandas_udf("parts binary, far binary")
    def measure(column: pd.Series) -> pd.DataFrame:
        whole = whole_parts(list(column), shape)
        return pd.DataFrame({"parts": [x.astype(np.int32).tobytes() for x in whole], "far": [x.tobytes() for x in pivot_distances(whole, pivots)]})

    measured = rows.withColumn("measured", measure("vector")).select("key", "label", "measured.*").checkpoint()
    for _ in range(rounds if lead else 0):
        codebooks = _learn_round(measured.select("parts", "far"), shape, codebooks, pivots)

    @F.pandas_udf("code binary, error long")
    def encode(part: pd.Series, far: pd.Series) -> pd.DataFrame:
        found = [(entry, error) for _, entry, error in _assign(pd.DataFrame({"parts": part, "far": far}), shape, codebooks, pivots)]
        return pd.DataFrame({"code": [e.astype(np.uint8).tobytes() for entry, _ in found for e in entry],
                             "error": np.concatenate([np.zeros(0, np.int64), *[error.sum(axis=1) for _, error in found]])})

    coded = measured.withColumn("coded", encode("parts", "far")).select(F.col("key").alias(key), F.col("label").alias(label), "coded.*")
    return coded, codebooks


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every embedding, what coding loses in it and over its label, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    coded = coded.checkpoint()
    lost = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return coded.join(lost, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
