"""How far the sources of a corpus differ in the words they use.

Within each language every source's word rates are compared with those of every
other source and of the language as a whole.  Words are counted by
length: up to eight bytes fit one machine word, up to sixteen fit two, and both
are radix-sorted and counted by runs; longer words are sorted as bytes in
buckets of similar length.  All rates are exact whole numbers per billion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Documents of a language that must hold a term for it to count.
LEAST_DOCS = 10
#: Most distinctive terms listed for a source.
TERMS = 10
#: Bytes of text counted at once, and counts compared in one task.
BLOCK, SLICE = 8_000_000, 100_000
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def _radix_order(columns: list[np.ndarray]) -> np.ndarray:
    """Order of rows by several columns, the last one first; sixteen bits a pass."""
    order = np.arange(len(columns[0]))
    for column in columns:
        for shift in range(0, int(column.max(initial=0)).bit_length(), 16):
            digit = (column[order] >> np.uint64(shift)).astype(np.uint16)
            order = order[np.argsort(digit, kind="stable")]
    return order


def _sorted_buckets(raw: np.ndarray, first: np.ndarray, size: np.ndarray, doc: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Occurrences of each length bucket, sorted by term and document, and where terms change.

    ``raw`` ends in at least 16 spare bytes.
    """
    words = np.ndarray(len(raw) - 7, dtype="<u8", buffer=raw, strides=(1,))
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    for low, high in ((1, 8), (9, 16)):
        use = np.flatnonzero((size >= low) & (size <= high))
        head, tail = first[use] + high - 8, size[use] - high + 8
        columns = [words[head] & full >> (64 - 8 * tail).astype(np.uint64)]
        if high == 16:
            columns.append(words[first[use]])
        order = _radix_order([doc[use].astype(np.uint64), *columns])
        changes = [c[order][1:] != c[order][:-1] for c in columns]
        yield use[order], np.logical_or.reduce(changes)
    width = 32
    while width // 2 < size.max(initial=0):
        use = np.flatnonzero((size > width // 2) & (size <= width))
        if len(use):
            place = np.arange(int(size[use].sum())) - np.repeat(np.cumsum(size[use]) - size[use], size[use])
            letters = np.zeros((len(use), width), dtype=np.uint8)
            letters[np.repeat(np.arange(len(use)), size[use]), place] = raw[np.repeat(first[use], size[use]) + place]
            terms = letters.view(f"S{width}").ravel()
            order = np.lexsort((doc[use], terms))
            yield use[order], terms[order][1:] != terms[order][:-1]
        width *= 2


def count_block(raw: np.ndarray, ends: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
    """Terms of some texts by group: ``group``, ``term``, ``n`` and ``docs``.

    ``raw`` holds the texts' bytes one after the other, ``ends`` where each one
    ends, ``group`` a number for each text.
    """
    by_group = np.argsort(group, kind="stable")
    number = np.empty(len(group), dtype=np.int64)
    number[by_group] = np.arange(len(group))
    letter = _LETTER[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[0] = edge[-1] = True
    edge[ends] = True
    first = np.flatnonzero(letter & (edge[:-1] | ~np.concatenate([[False], letter[:-1]])))
    size = np.flatnonzero(letter & (edge[1:] | ~np.concatenate([letter[1:], [False]]))) + 1 - first
    doc = number[np.searchsorted(ends, first, side="right")]
    lower = np.concatenate([_LOWER[raw], np.zeros(16, dtype=np.uint8)])
    groups, starts, sizes, counts, docs = [], [], [], [], []
    for at, new_term in _sorted_buckets(lower, first, size, doc):
        if not len(at):
            continue
        own = group[by_group[doc[at]]]
        new_run = np.concatenate([[True], new_term | (own[1:] != own[:-1])])
        new_doc = new_run | np.concatenate([[True], doc[at][1:] != doc[at][:-1]])
        run = np.flatnonzero(new_run)
        groups.append(own[run])
        starts.append(first[at[run]])
        sizes.append(size[at[run]])
        counts.append(np.diff(np.append(run, len(at))))
        docs.append(np.add.reduceat(new_doc.astype(np.int64), run))
    groups, starts, sizes, counts, docs = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (groups, starts, sizes, counts, docs))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    letters = lower[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    terms = pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))
    return pa.RecordBatch.from_arrays([pa.array(groups), terms, pa.array(counts), pa.array(docs)], ["group", "term", "n", "docs"])


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` that hold it.

    Reads ``text``, ``lang`` and ``source``, none of them NULL.  A term is a run
    of ASCII letters and characters beyond ASCII; only A-Z are lower-cased.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table({c: batch.column(c) for c in ("lang", "source")}).to_pandas()
            group = keys.groupby(["lang", "source"], sort=False).ngroup().to_numpy()
            names = keys.drop_duplicates()
            texts = batch.column("text").cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
            raw = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
            low = 0
            while low < len(texts):
                high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + BLOCK, side="right")) - 1)
                found = count_block(raw[offsets[low]:offsets[high]], offsets[low + 1:high + 1] - offsets[low], group[low:high])
                own = found.column("group").to_numpy()
                columns = [pa.array(names[c].to_numpy()[own], pa.string()) for c in ("lang", "source")]
                yield pa.RecordBatch.from_arrays([*columns, *found.columns[1:]], ["lang", "source", "term", "n", "docs"])
                low = high

    blocks = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return blocks.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _rate(count: str, total: str) -> Column:
    """Smoothed occurrences per billion; exact for counts of any size."""
    return F.expr(f"1 + cast(coalesce({count}, 0) + 2 as decimal(20,0)) * 1000000000 div (coalesce({total}, 0) + 2 * terms)")


def _gap(a: str, b: str) -> Column:
    """Squared difference of two rates in units of their sum."""
    return F.expr(f"({a} - {b}) * ({a} - {b}) div ({a} + {b})")


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Sum the gaps between all sources of a language over one slice of terms.

    A row without a term gives a source's rate for terms that it lacks.
    """
    lacking = rows["term"].isna()
    absent, present = rows[lacking], rows[~lacking]
    names, rest = pd.Index(absent["source"]), absent["rate"].to_numpy()
    source, term = names.get_indexer(present["source"]), pd.factorize(present["term"])[0]
    order = np.argsort(term, kind="stable")
    source, term, rate = source[order], term[order], present["rate"].to_numpy()[order]
    sums = np.zeros((len(names), len(names)), dtype=np.int64)
    width = max(1, 1_000_000 // len(names))
    for low in range(0, int(term.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(term, [low, low + width])
        table = np.repeat(rest[:, None], min(width, int(term[-1]) + 1 - low), axis=1)
        table[source[a:b], term[a:b] - low] = rate[a:b]
        for i in range(len(names)):
            away = table - table[i]
            sums[i] += (away * away // (table + table[i])).sum(axis=1)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": names[one], "item": names[other], "value": sums[one, other]})


def source_divergence(docs: DataFrame) -> DataFrame:
    """Compare each source's words with the other sources and the whole of its language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` lists every other source of the language by the gap between
    the two, summed over all terms that at least ten of the language's documents
    hold; so it has a row for each ordered pair of sources.  Part ``term`` lists
    the ten terms that the source uses most above the language's rate.  NULL in
    ``text``, ``lang`` or ``source`` counts as empty; sources without terms are
    compared too; a language without common terms has gaps of 0.  Repeated rows
    count as often as they stand; ties go to the smaller item; other columns are
    not read.
    """
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    same = Window.partitionBy("lang", "term")
    counts = count_terms(rows).select(
        "lang", "source", "term", "n", F.sum("n").over(same).alias("lang_n"), F.sum("docs").over(same).alias("lang_docs"),
        (F.row_number().over(same.orderBy("source")) == 1).alias("leads")).where(F.col("lang_docs") >= LEAST_DOCS).drop("lang_docs").checkpoint()
    totals = counts.groupBy("lang", "source").agg(
        F.sum("n").alias("total"), F.count("*").alias("size"), F.count_if("leads").alias("led"), F.sum(F.when(F.col("leads"), F.col("lang_n"))).alias("led_n"))
    langs = totals.groupBy("lang").agg(F.sum("led").alias("terms"), F.sum("led_n").alias("lang_total"), (F.sum("size") / SLICE + 1).cast("int").alias("slices"))
    groups = rows.select("lang", "source").distinct().join(totals.select("lang", "source", "total"), ["lang", "source"], "left")
    groups = groups.join(langs, "lang", "left").fillna({"terms": 0, "slices": 1}).checkpoint()
    rated = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "slices", _rate("n", "total").alias("rate"), _rate("lang_n", "lang_total").alias("lang_rate"))
    slices = rated.select("lang", "source", "term", "rate", F.expr("cast(pmod(xxhash64(term), slices) as int)").alias("slice"))
    absent = groups.select(
        "lang", "source", F.lit(None).cast("string").alias("term"), F.when(F.col("terms") > 0, _rate("0", "total")).otherwise(1).alias("rate"),
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    pairs = slices.union(absent).groupBy("lang", "slice").applyInPandas(_compare, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    terms = rated.where("rate > lang_rate").select("lang", "source", F.col("term").alias("item"), _gap("rate", "lang_rate").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
              for part, rows in (("pair", pairs), ("term", terms))]
    return ranked[0].union(ranked[1].where(F.col("rank") <= TERMS))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between the sources of the documents, and the terms that set each apart."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
