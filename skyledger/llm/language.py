"""Language identification that weighs several kinds of evidence.

For each language the log-probabilities of independent evidence are added: the
text under a character trigram model, the language the markup declares, the
suffix of the address, and how often the host, its site and the whole corpus
use the language.  Host counts come from one grouped aggregation and are
smoothed towards the site's, and those towards the corpus's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.urls import url_host

#: Trigrams are hashed to this many cells.
CELLS = 1 << 16
#: Labelled documents of each language that the text model learns from, at most.
TRAINING_DOCS = 2000
#: Characters read at once; a task needs about forty bytes for each.
BLOCK = 250_000
#: Share of declarations and address suffixes taken to be right.
DECLARED_RIGHT, SUFFIX_RIGHT = 0.9, 0.8
#: Documents' worth of evidence that a wider prior adds to a narrower one.
PRIOR_WEIGHT = 5.0
#: Text evidence counts for at most this many letters, as letters are not independent.
FULL_TEXT = 200
#: Letters below which a text says nothing itself, and the least share of seen trigrams.
LEAST_LETTERS, LEAST_KNOWN = 3, 0.2
#: Letters from which a text of unseen trigrams is in another language, whatever is declared.
FOREIGN_LETTERS = 20


def _cells(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram cell and text number of every trigram that holds a letter."""
    data = [f" {t.lower()} \n".encode("utf-8", "surrogatepass") for t in texts]
    raw = np.frombuffer(b"".join(data), dtype=np.uint8)
    letter = ((raw >= 97) & (raw <= 122)) | (raw >= 128)
    plain = np.where(letter, raw, 32).astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(d) for d in data])
    grams = plain[:-2] << 16 | plain[1:-1] << 8 | plain[2:]
    use = letter[1:-1]
    return (grams[use] * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64) % CELLS, owner[1:-1][use]


def _blocks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``BLOCK`` characters; a longer text stands alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > BLOCK:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def train_text_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                     most: int = TRAINING_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages, and log-probabilities by trigram cell and language.

    Learns from at most about ``most`` documents of each language, drawn by
    hash; the result has a fixed size.  Rows without text or language teach
    nothing.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = known.groupBy("lang").count()
    sample = known.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(1_000_000.0 * most) / F.col("count")).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, part in batch.groupby("lang"):
                texts = list(part["text"])
                n = sum(np.bincount(_cells(texts[low:high])[0], minlength=CELLS) for low, high in _blocks(texts))
                yield pd.DataFrame({"lang": name, "cell": np.flatnonzero(n), "n": n[n > 0]})

    cells = sample.mapInPandas(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(cells["lang"].unique())
    counts = np.zeros((CELLS, len(names)))
    counts[cells["cell"].to_numpy(), [names.index(x) for x in cells["lang"]]] = cells["n"]
    seen = counts.sum(axis=1) > 0
    model = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * CELLS)).astype(np.float32)
    return names, np.column_stack([model, seen.astype(np.float32)])


def text_evidence(rows: DataFrame, names: list[str], model: np.ndarray) -> DataFrame:
    """Read ``text`` and add ``evidence`` (log-probability by language, the
    best at 0), ``letters`` and ``known`` (share of trigrams seen in training)."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("evidence array<double>, letters long, known double")
    def read(column: pd.Series) -> pd.DataFrame:
        table, texts = shared.value, list(column)
        sums, letters = np.zeros((len(texts), table.shape[1])), np.zeros(len(texts), dtype=np.int64)
        for low, high in _blocks(texts):
            cells, owner = _cells(texts[low:high])
            for j in range(table.shape[1]):
                sums[low:high, j] = np.bincount(owner, weights=table[cells, j], minlength=high - low)
            letters[low:high] = np.bincount(owner, minlength=high - low)
        scale = np.minimum(1, FULL_TEXT / np.maximum(letters, 1))[:, None]
        scores = sums[:, :-1] * scale
        scores -= scores.max(axis=1, keepdims=True) if scores.shape[1] else 0
        return pd.DataFrame({"evidence": list(scores), "letters": letters, "known": sums[:, -1] / np.maximum(letters, 1)})

    return rows.withColumn("read", read("text")).select("*", "read.*").drop("read")


def _code(value: Column) -> Column:
    """Language code without its region, in lower case; empty for NULL."""
    return F.lower(F.regexp_extract(F.coalesce(value, F.lit("")), r"^[A-Za-z]+", 0))


def _claim(value: Column, names: list[str], right: float) -> Column:
    """Log-probability of a claimed language under each language."""
    known = _code(value)
    wrong = (1 - right) / max(len(names) - 1, 1)
    hit = known.isin(*names) if names else F.lit(False)
    return F.when(hit, F.array(*[F.log(F.when(known == x, right).otherwise(wrong)) for x in names])).otherwise(
        F.array(*[F.lit(0.0) for _ in names]))


def host_votes(read: DataFrame, tell: Column, languages: int) -> DataFrame:
    """How many texts of each ``host`` and ``site`` have their best evidence in each language.

    Only texts that ``tell`` count.  They are chosen while counting: a filter on
    what was read from a text would read every text a second time, in another
    Python process of the same task.
    """
    best = F.when(tell, F.array_position("evidence", F.array_max("evidence")))
    votes = [F.count_if(best == i + 1).cast("double").alias(f"v{i}") for i in range(languages)]
    return read.groupBy("host", "site").agg(*votes, F.count_if(tell).alias("texts")).where("texts > 0").drop("texts")


def identify(rows: DataFrame, names: list[str], model: np.ndarray) -> DataFrame:
    """Language of rows with ``text``, ``declared``, ``suffix``, ``host`` and ``site``.

    Adds ``language`` and ``confidence``, its posterior probability.  A text too
    short to tell is silent evidence: the declared language and the priors
    decide, if they make one language likelier than all others together.  NULL
    are blank texts, those in a language unknown to the model, and short ones
    without such a lead.  Any of the columns may be NULL; that evidence is then
    silent.  Ties go to the language that comes first by name.
    """
    if not names:
        return rows.withColumn("confidence", F.lit(None).cast("double")).withColumn("language", F.lit(None).cast("string"))
    tell = (F.col("letters") >= LEAST_LETTERS) & (F.col("known") >= LEAST_KNOWN)
    read = text_evidence(rows.withColumn("text", F.coalesce("text", F.lit(""))), names, model)
    declared = _code(F.col("declared"))
    short = ~tell & F.col("text").rlike(r"\S") & (
        ((F.col("letters") < LEAST_LETTERS) & (declared == "")) | ((F.col("letters") < FOREIGN_LETTERS) & declared.isin(*names)))
    read = read.withColumn("short", short).withColumn("evidence", F.transform(
        F.arrays_zip(F.when(tell, F.col("evidence")).otherwise(F.array(*[F.lit(0.0) for _ in names])).alias("a"), _claim(F.col("declared"), names, DECLARED_RIGHT).alias("b"),
                     _claim(F.col("suffix"), names, SUFFIX_RIGHT).alias("c")), lambda x: x["a"] + x["b"] + x["c"]))
    votes = host_votes(read, tell, len(names)).checkpoint()
    columns = [f"v{i}" for i in range(len(names))]
    whole = votes.agg(*[F.sum(c).alias(c) for c in columns]).first()
    total = sum(whole[c] or 0 for c in columns) + len(names)
    corpus = [((whole[c] or 0) + 1) / total for c in columns]
    by_site = votes.groupBy(F.col("site").alias("prior_site")).agg(*[F.sum(c).alias(f"s{i}") for i, c in enumerate(columns)])

    def smoothed(counts: list[Column], wider: list[Column]) -> list[Column]:
        n = sum(counts, F.lit(0.0))
        return [(c + PRIOR_WEIGHT * w) / (n + PRIOR_WEIGHT) for c, w in zip(counts, wider, strict=True)]

    site = smoothed([F.col(f"s{i}") for i in range(len(names))], [F.lit(x) for x in corpus])
    host = smoothed([F.col(c) for c in columns], site)
    priors = votes.join(by_site, F.col("site").eqNullSafe(F.col("prior_site"))).select(
        F.col("host").alias("prior_host"), "prior_site", F.array(*[F.log(x) for x in host]).alias("prior"))
    joined = read.join(priors, F.col("host").eqNullSafe(F.col("prior_host")) & F.col("site").eqNullSafe(F.col("prior_site")), "left")
    silent = F.array(*[F.lit(float(np.log(x))) for x in corpus])
    posterior = F.zip_with("evidence", F.coalesce("prior", silent), lambda a, b: a + b)
    best = F.array_max("posterior")
    sure = 1 / F.aggregate("posterior", F.lit(0.0), lambda s, x: s + F.exp(x - best))
    told = tell | (F.col("short") & (sure > 0.5))
    return joined.withColumn("posterior", posterior).withColumn("confidence", F.when(told, sure)).withColumn(
        "language", F.when(told, F.element_at(F.array(*map(F.lit, names)), F.array_position("posterior", best).cast("int")))
    ).drop("posterior", "prior", "prior_host", "prior_site", "evidence", "letters", "known", "short")


def visible_text(html: Column) -> Column:
    """Text of a page without scripts, styles and tags."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>", " ")
    return F.regexp_replace(F.regexp_replace(bare, r"<[^>]*>", " "), r"&[#A-Za-z0-9]+;", " ")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every crawled page, from its text, markup, address and host."""
    names, model = train_text_model(spark.read.parquet(f"{folder}/documents.parquet"))
    host = url_host(F.col("url"))
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(
        "page_id", visible_text(F.col("html")).alias("text"),
        F.regexp_extract("html", r"""(?i)<html[^>]*\slang=["']?([A-Za-z-]+)""", 1).alias("declared"),
        F.regexp_extract(host, r"\.([a-z]{2})$", 1).alias("suffix"), host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("site"))
    return identify(pages, names, model).select("page_id", "host", "declared", "language", "confidence")


def keep_told_languages(docs: DataFrame) -> DataFrame:
    """Documents whose language can be told; all, if none is labelled to learn from.

    The source of a document stands for its host, its ``lang`` for what the
    markup declares.
    """
    names, model = train_text_model(docs)
    if not names:
        return docs
    # The text stands beside the other columns, so it travels once.  Documents without one go anyway.
    others = F.struct(F.lit(0), *[c for c in docs.columns if c != "text"])
    rows = docs.select(others.alias("row"), F.col("text"), F.col("lang").alias("declared"),
                       F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"), F.lit("").alias("site"))
    told = identify(rows, names, model).where("language is not null")
    return told.select(*[F.col("text" if c == "text" else f"row.`{c}`") for c in docs.columns])
