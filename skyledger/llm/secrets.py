"""Secrets in text: assigned values, access identifiers and long hexadecimal
strings, plus parts that only count as credentials next to each other.

A bare forty-character token or an endpoint address proves nothing alone.  Both
are joined by interval with the access identifiers and secrets around them, and
are reported only when the complementary part lies within the scope.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: May follow "=" directly, as in lines of environment files.
BARE_SECRET = r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])"
ENDPOINT = r"(?:https?|wss?|s3|jdbc:[a-z]+)://[A-Za-z0-9.-]+(?::[0-9]+)?"
#: Farthest distance, in characters, between the parts of one credential.
SCOPE = 300
BASE_KINDS = ("assign", "access", "hex")
_SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"
#: Items folded, and characters cut, at a time; keeps long texts linear.
BLOCK = 400


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _outputs(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Everything that a fold over ``items`` puts out, as one array of type ``kind``.

    ``step`` maps the carried value and an item to the next carried value and an
    array of outputs.  Adding to an array copies it, so outputs are gathered in
    blocks and the blocks joined at the end.
    """
    def add(state: Column, item: Column) -> Column:
        carried, out = step(state["carried"], item)
        return F.struct(carried.alias("carried"), F.concat(state["out"], out).alias("out"))

    def in_blocks(every: Column) -> Column:
        def add_block(state: Column, number: Column) -> Column:
            part = F.slice(every, number * BLOCK + 1, F.lit(BLOCK))
            folded = F.aggregate(part, F.struct(state["carried"].alias("carried"), F.array().cast(kind).alias("out")), add)
            return _once(folded, lambda f: F.struct(f["carried"].alias("carried"), F.concat(state["out"], F.array(f["out"])).alias("out")))

        numbers = F.sequence(F.lit(0), F.floor(F.size(every) / BLOCK).cast("int"))
        zero = F.struct(start.alias("carried"), F.array().cast(f"array<{kind}>").alias("out"))
        return F.aggregate(numbers, zero, add_block, lambda state: F.flatten(state["out"]))

    return _once(items, in_blocks)


def find_spans(text: Column, pattern: str, kind: str, rank: int, keep=None) -> Column:
    """Spans of a pattern's leftmost matches that do not overlap, in code points.

    The text between matches gives their positions.  ``keep`` maps a match to a
    condition; a match that fails it is dropped but stays consumed.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    step = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))
    none = F.array().cast(_SPANS)

    def add(at: Column, piece: Column) -> tuple[Column, Column]:
        start = at + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end")))
        wanted = piece["match"].isNotNull()
        if keep is not None:
            wanted = wanted & keep(piece["match"])
        return end, F.when(wanted, span).otherwise(none)

    return F.when(text.rlike(pattern), _outputs(step, F.lit(0), add, _SPANS)).otherwise(none)


def _near(spans: Column, others: Column, scope: int) -> Column:
    """The spans with one of ``others`` at most ``scope`` characters away.

    An interval join by one pass over both in order: a span comes after all
    others that start early enough, and the farthest end among them decides.
    """
    none = F.array().cast(_SPANS)
    asked = F.transform(spans, lambda s: F.struct((s["end"] + scope).alias("at"), F.lit(1).alias("asks"), s.alias("span")))
    known = F.transform(others, lambda o: F.struct(o["start"].alias("at"), F.lit(0).alias("asks"), o.alias("span")))

    def meet(farthest: Column, event: Column) -> tuple[Column, Column]:
        span, asks = event["span"], event["asks"] == 1
        return (F.when(asks, farthest).otherwise(F.greatest(farthest, span["end"])),
                F.when(asks & (farthest >= span["start"] - scope), F.array(span)).otherwise(none))

    joined = _outputs(F.sort_array(F.concat(asked, known)), F.lit(-2 * scope - 1), meet, _SPANS)
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), joined).otherwise(none)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, text: str = "text", scope: int = SCOPE) -> DataFrame:
    """The input with ``found``: spans by kind, each (start, rank, kind, end).

    ``found`` has the fields ``assign``, ``access``, ``hex`` (base kinds) and
    ``linked`` (bare secrets with an access identifier in scope, and endpoints
    with an access identifier or an assigned secret in scope).  The input's
    columns come back as the struct ``row``, so no name can clash.  NULL text
    counts as empty; rows are neither joined nor merged, so repeats stay.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    base = docs.select(
        F.struct("*").alias("row"),
        find_spans(body, ASSIGN, "assign", 0, lambda m: F.char_length(F.regexp_extract(m, ASSIGN, 1)) >= 6).alias("assign"),
        find_spans(body, ACCESS, "access", 1).alias("access"),
        find_spans(body, HEX, "hex", 2).alias("hex"),
        find_spans(body, BARE_SECRET, "secret", 3).alias("bare"),
        find_spans(body, ENDPOINT, "endpoint", 4).alias("endpoint"))
    linked = F.concat(_near(F.col("bare"), F.col("access"), scope),
                      _near(F.col("endpoint"), F.concat("access", "assign"), scope))
    return base.select("row", F.struct("assign", "access", "hex", linked.alias("linked")).alias("found"))


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The input with every secret in its text replaced by a mark.

    Spans that overlap are replaced once.  An endpoint stays: it is an address,
    not a secret.  All other columns, and texts without secrets, stay as they are.
    """
    scanned = scan_secrets(docs, text)
    spans = F.filter(F.sort_array(F.concat("found.assign", "found.access", "found.hex", "found.linked")),
                     lambda s: s["kind"] != "endpoint")
    body = F.col(f"row.`{text}`")

    def without(blocks: Column) -> Column:
        # Cutting from short blocks spares counting characters from the start of the text each time.
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK).cast("int")
            around = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
            return F.substring(around, start % BLOCK + 1, end - start)

        def cut(at: Column, s: Column) -> tuple[Column, Column]:
            kept = F.when(s["start"] >= at, F.array(between(at, s["start"]), F.lit(mark))).otherwise(F.array().cast("array<string>"))
            return F.greatest(at, s["end"]), kept

        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(_outputs(spans, F.lit(0), cut, "array<string>"), ""), between(last, F.char_length(body)))

    clean = _once(F.regexp_extract_all(body, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), without)
    return scanned.select(*[
        F.when(F.size(spans) > 0, clean).otherwise(body).alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, and the spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    base = F.concat(*[F.col(f"found.{k}") for k in BASE_KINDS])
    return scan_secrets(docs).select(
        "row.doc_id", *[F.size(f"found.{k}").cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.concat(base, "found.linked")).alias("spans"))
