"""URL filter: explicit host and path rules, and a character model for the rest.

URLs that a rule decides are also the training set.  Two character models, one
of the accepted and one of the rejected URLs, share one table of four-character
grams; contexts of three, two, one and no characters are interpolated by
Witten-Bell smoothing.  A URL without a rule is judged by its mean
log-likelihood difference a character, against the midpoint of the two classes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host, path prefix, verdict)
DEFAULT_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
CONTEXT = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with
    A-Z in lower case; empty for NULL and for text without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule (``length``, ``rule``, ``verdict``) that covers a URL, or NULL.

    A rule covers its host and every subdomain when the path starts with the
    rule's path.  ``rules`` become part of the expression: keep them to a few
    hundred.
    """
    found = [
        F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
               F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for h, p, v in rules
    ]
    return F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def _grams(text: Column) -> Column:
    """Every character of the text and of its end mark, led by its context."""
    padded = F.concat(F.lit("\u0002" * CONTEXT), text, F.lit("\u0003"))
    return F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda i: F.substring(padded, i, CONTEXT + 1))


def gram_evidence(counts: DataFrame) -> DataFrame:
    """``gram`` and ``llr``, the log-likelihood difference accepted - rejected.

    ``counts`` holds ``gram``, ``allow`` and ``block`` (occurrences in each
    class, 0 for grams that only unlabelled URLs have).
    """
    table = counts.withColumn("next", F.substring("gram", CONTEXT + 1, 1))
    letters = counts.select(F.substring("gram", CONTEXT + 1, 1).alias("next")).distinct().count()
    for label in ("allow", "block"):
        table = table.withColumn(f"p_{label}", F.lit(1.0 / max(letters, 1)))
    for order in range(CONTEXT + 1):
        tail = F.substring("gram", CONTEXT + 1 - order, order + 1)
        level = (
            table.groupBy(tail.alias("tail"))
            .agg(*[F.sum(label).alias(label) for label in ("allow", "block")])
            .withColumn("context", F.substring("tail", 1, order))
        )
        totals = level.groupBy("context").agg(
            *[F.sum(label).alias(f"n_{label}") for label in ("allow", "block")],
            *[F.sum((F.col(label) > 0).cast("long")).alias(f"t_{label}") for label in ("allow", "block")])
        level = level.join(totals, "context").select(
            "tail", *[F.col(label).alias(f"c_{label}") for label in ("allow", "block")],
            *[f"{x}_{label}" for x in "nt" for label in ("allow", "block")])
        table = table.withColumn("tail", tail).join(level, "tail")
        for label in ("allow", "block"):
            n, t, c = (F.col(f"{x}_{label}") for x in "ntc")
            table = table.withColumn(f"p_{label}", F.when(n > 0, (c + t * F.col(f"p_{label}")) / (n + t))
                                     .otherwise(F.col(f"p_{label}")))
        table = table.select("gram", "allow", "block", "p_allow", "p_block")
    return table.select("gram", "allow", "block", (F.log("p_allow") - F.log("p_block")).alias("llr"))


def filter_urls(pages: DataFrame, url: str = "url", key: str = "page_id",
                rules: Sequence[tuple[str, str, str]] = DEFAULT_RULES) -> DataFrame:
    """Judge every URL: key, ``host``, ``path``, ``rule``, ``verdict``, ``score``.

    One row comes out for each row that goes in, repeated rows and NULL keys
    included; other columns of the input are not read.  ``score`` is the mean
    log-likelihood difference less the calibrated threshold, and the verdict of
    a URL without a rule is ``allow`` from 0 up.  An empty URL, and every URL
    when the rules give only one class to learn from, scores 0.
    """
    judged = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    urls = judged.groupBy("host", "path").agg(F.first("found.verdict").alias("label"))
    urls = urls.withColumn("address", F.concat("host", "path"))
    grams = urls.where(F.col("address") != "").select("host", "path", "label", F.explode(_grams(F.col("address"))).alias("gram"))
    counts = grams.groupBy("gram").agg(
        *[F.count(F.when(F.col("label") == label, 1)).alias(label) for label in ("allow", "block")])
    evidence = gram_evidence(counts.checkpoint()).checkpoint()
    means = evidence.agg(
        *[(F.sum(F.col("llr") * F.col(label)) / F.sum(label)).alias(label) for label in ("allow", "block")]).first()
    known = means["allow"] is not None and means["block"] is not None
    threshold = (means["allow"] + means["block"]) / 2 if known else 0.0
    llr = F.avg("llr") - F.lit(threshold) if known else F.lit(0.0)
    scores = grams.join(evidence.select("gram", "llr"), "gram").groupBy("host", "path").agg(llr.alias("score"))
    score = F.coalesce("score", F.lit(0.0))
    return judged.join(scores, ["host", "path"], "left").select(
        F.col("key").alias(key), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(score >= 0, "allow").otherwise("block")).alias("verdict"),
        score.alias("score"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"))
