"""Delimited text files to typed tables.

Fields bind by position to a declared schema and the header line is skipped.
An unquoted empty field is NULL, ``""`` is an empty string, a doubled quote
inside quotes is one quote, and quoted fields may span lines when
``multiline`` is set (such files cannot be split, so use it only where it is
needed).  Every field is first read as text and validated against its type,
so a wrong field count or a bad number rejects the row whichever columns a
later step selects.
"""

from __future__ import annotations

import re
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.text import fits_type, typed
from skyledger.operators.joins import broadcast_file_list

# Marker that never occurs in the data; unquoted empty fields read as it and
# become NULL, while a quoted empty field stays an empty string.
NULL_MARKER = "\u0001"
CORRUPT = "_corrupt_record"
FILE = "_file"


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return re.sub("^file:/+", "file:/", fs.makeQualified(p).toUri().toString())


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def read_csv_text(spark: SparkSession, paths: Sequence[str], schema: T.StructType, sep: str = ",",
                  multiline: bool = False) -> DataFrame:
    """Every field as text, plus the malformed-row text and the file path."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]
                               + [T.StructField(CORRUPT, T.StringType())])
    df = (spark.read.schema(text_schema)
          .option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
          .option("nullValue", NULL_MARKER).option("multiLine", multiline)
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
          .csv(list(paths)))
    return df.select(*[f.name for f in schema.fields], CORRUPT, F.regexp_replace("_metadata.file_path", "^file:/+", "file:/").alias(FILE))


def bad_row(schema: T.StructType) -> Column:
    """True for a row with a wrong field count or a value its type rejects.

    Text fields are checked for the reserved NULL marker, which also keeps
    every field referenced: the reader then parses whole rows, so a short or
    long row is caught even when a later step selects a few columns.
    """
    bad = F.col(CORRUPT).isNotNull()
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            bad = bad | F.coalesce(F.col(f.name).contains(NULL_MARKER), F.lit(False))
        else:
            bad = bad | ~fits_type(F.col(f.name), f.dataType)
    return bad


def typed_rows(text: DataFrame, schema: T.StructType, strict: bool) -> DataFrame:
    """Cast the text fields; with ``strict`` a bad row fails the job."""
    cols = []
    for f in schema.fields:
        value = typed(F.col(f.name), f.dataType)
        if strict:
            err = F.raise_error(F.concat(F.lit("malformed row in "), F.col(FILE)))
            value = F.when(bad_row(schema), err.cast(f.dataType)).otherwise(value)
        cols.append(value.alias(f.name))
    return text.select(*cols, F.col(FILE))


def load_csv(spark: SparkSession, paths: Sequence[str] | str, schema: T.StructType, sep: str = ",",
             multiline: bool = False) -> DataFrame:
    """Load files into the declared schema; one bad row fails the load."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    text = read_csv_text(spark, paths, schema, sep, multiline)
    return typed_rows(text, schema, strict=True).drop(FILE)


def load_keyed_csv(spark: SparkSession, paths: Mapping[str, str], schema: T.StructType, key_col: str,
                   sep: str = ";") -> DataFrame:
    """Load one file per key (e.g. per station) in a single scan.

    The key of each row comes from the file it was read from.  All files load
    or none does.
    """
    keys = spark.createDataFrame([(_qualified(spark, p), k) for k, p in paths.items()],
                                 f"{FILE} string, {key_col} string")
    text = read_csv_text(spark, list(paths.values()), schema, sep)
    rows = typed_rows(text, schema, strict=True)
    return rows.join(F.broadcast(keys), FILE).select(key_col, *[f.name for f in schema.fields])


def load_csv_isolated(spark: SparkSession, paths: Sequence[str], schema: T.StructType, sep: str = ",",
                      multiline: bool = False) -> tuple[DataFrame, DataFrame]:
    """Load each file whole or not at all.

    Returns (rows of the accepted files with their ``source_file`` name,
    per-file report).  A missing or malformed file is reported and skipped;
    the others still load.
    """
    listed = [(p, _qualified(spark, p), _exists(spark, p)) for p in paths]
    present = [p for p, _, ok in listed if ok]
    manifest = spark.createDataFrame([(p, q, ok) for p, q, ok in listed],
                                     f"path string, {FILE} string, present boolean")
    if present:
        text = read_csv_text(spark, present, schema, sep, multiline)
        per_file = text.groupBy(FILE).agg(F.count(F.lit(1)).alias("lines"),
                                          F.count_if(bad_row(schema)).alias("bad_lines"))
    else:
        text = None
        per_file = spark.createDataFrame([], f"{FILE} string, lines bigint, bad_lines bigint")
    report = manifest.join(per_file, FILE, "left").select(
        "path", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
        F.when(~F.col("present"), F.lit("missing"))
        .when(F.col("bad_lines") > 0, F.lit("rejected"))
        .otherwise(F.lit("loaded")).alias("status"),
        F.col(FILE))
    if text is None:
        empty = spark.createDataFrame([], T.StructType(list(schema.fields) + [T.StructField("source_file", T.StringType())]))
        return empty, report.drop(FILE)
    # The list of given paths bounds it, so the files are not read to count it.
    good = broadcast_file_list(report.where(F.col("status") == "loaded").select(FILE, "path").dropDuplicates([FILE]), bounded_by=manifest)
    rows = typed_rows(text.join(good.select(FILE), FILE, "left_semi"), schema, strict=False).join(good, FILE)
    rows = rows.withColumn("source_file", F.element_at(F.split("path", "/"), -1)).drop(FILE, "path")
    return rows, report.drop(FILE)


def load_monthly_csv(spark: SparkSession, folder: str, manifest: DataFrame, months: Sequence[str],
                     schema: T.StructType, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Load the files that the manifest lists for some months (``2024-01``).

    ``manifest`` holds each ``source_file`` and its ``period``; a month may have
    several files.  Each loads whole or not at all (see :func:`load_csv_isolated`).
    """
    listed = manifest.where(F.col("period").isin(list(months))).select("source_file").distinct()
    paths = [f"{folder}/{r.source_file}" for r in listed.orderBy("source_file").collect()]
    return load_csv_isolated(spark, paths, schema, sep)
