"""Flight landing lines to the typed raw flight table.

The landing table holds one row per data line of a monthly on-time file,
already split into its thirty text fields.  A file loads whole or not at all:
one bad line rejects the file, and the other files still load.  A listed file
with no lines is reported missing; lines of unlisted files are never loaded.

At scale this is two passes over the landing rows: a narrow aggregate per
file (only the validated columns are read), then a semi-join of the rows with
the small set of accepted files.  No row-level shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.loadtime import instant_literal
from skyledger.functions.text import PLAIN_DECIMAL, SIGNED_INT
from skyledger.operators.joins import broadcast_file_list
from skyledger.schemas import FLIGHT_DOUBLE_FIELDS, FLIGHT_FIELDS, FLIGHT_INT_FIELDS

EXPECTED_FIELDS = len(FLIGHT_FIELDS)


def _field_problems() -> list[tuple[str, Column, Column]]:
    """(column name, is bad, offending value) for every field rule."""
    out = [("field_count", F.col("field_count") != EXPECTED_FIELDS,
            F.col("field_count").cast("string"))]
    for c in FLIGHT_INT_FIELDS:
        v = F.col(c)
        out.append((c, v.isNotNull() & (~v.rlike(SIGNED_INT) | v.try_cast("int").isNull()), v))
    for c in FLIGHT_DOUBLE_FIELDS:
        v = F.col(c)
        out.append((c, v.isNotNull() & ~v.rlike(PLAIN_DECIMAL), v))
    return out


def line_is_bad() -> Column:
    """True for a landing line that would reject its file."""
    bad = F.lit(False)
    for _, cond, _ in _field_problems():
        bad = bad | F.coalesce(cond, F.lit(False))
    return bad


def flight_line_errors(rows: DataFrame) -> DataFrame:
    """Every malformed value: (row_id, source_file, line_no, column_name, value).

    A wrong field count gives column ``field_count`` with the count as text; a
    line with several problems gives several rows.  All files are checked.
    """
    problems = F.array(*[
        F.when(F.coalesce(cond, F.lit(False)),
               F.struct(F.lit(name).alias("column_name"), value.alias("value")))
        for name, cond, value in _field_problems()
    ])
    return (rows.select("row_id", "source_file", "line_no",
                        F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("p"))
            .select("row_id", "source_file", "line_no", "p.column_name", "p.value"))


def file_load_report(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Outcome per file named in the manifest or in the landing lines.

    status: ``missing`` (listed, no lines), ``unlisted`` (lines, not listed),
    ``rejected`` (a bad line) or ``loaded``.
    """
    per_file = (rows.groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("lines"), F.count_if(line_is_bad()).alias("bad_lines")))
    listed = files.select("source_file", "period", F.lit(True).alias("_listed"))
    joined = per_file.join(listed, "source_file", "full")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    bad = F.coalesce(F.col("bad_lines"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("_listed").isNotNull() & (lines == 0), F.lit("missing"))
              .when(F.col("_listed").isNull(), F.lit("unlisted"))
              .when(bad > 0, F.lit("rejected"))
              .otherwise(F.lit("loaded")))
    return joined.select("source_file", "period", lines.alias("lines"), bad.alias("bad_lines"),
                         status.alias("status"))


def accepted_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Names of the files that load: listed, present and without a bad line."""
    return (file_load_report(rows, files).where(F.col("status") == "loaded")
            .select("source_file"))


def typed_flight_lines(rows: DataFrame) -> DataFrame:
    """Bind the thirty text fields by position to their declared types."""
    cols = [F.col("source_file"), F.col("line_no")]
    for name, dtype in FLIGHT_FIELDS:
        v = F.col(name)
        cols.append(v if dtype.typeName() == "string" else v.try_cast(dtype).alias(name))
    return rows.select(*cols)


def ingest_flight_lines(rows: DataFrame, files: DataFrame, processed_at=None,
                        only_files: DataFrame | None = None,
                        report: DataFrame | None = None) -> DataFrame:
    """Typed raw flights: every line of every accepted file, repeats kept.

    ``only_files`` (a ``source_file`` column) narrows the load further, e.g.
    to the files a resumed run still has to load.  ``report`` is an already
    written :func:`file_load_report`, which saves a pass over the lines.
    """
    if report is not None:
        good = report.where(F.col("status") == "loaded").select("source_file")
    else:
        good = accepted_files(rows, files)
    if only_files is not None:
        good = good.join(only_files.select("source_file").distinct(), "source_file", "left_semi")
    # Accepted files are a subset of the manifest, so the manifest bounds them.
    loaded = rows.join(broadcast_file_list(good, bounded_by=files), "source_file", "left_semi")
    return typed_flight_lines(loaded).withColumn("processed_dttm", instant_literal(processed_at))
