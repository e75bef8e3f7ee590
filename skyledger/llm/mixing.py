"""Mix sources to target weights by entropy balancing.

Each source gets a number of words to supply.  The document rates closest to
"take every document once" (in relative entropy) that supply them are
exponentially tilted by document length, up to a cap.  The tilt is the root of
the convex dual, found by safeguarded Newton steps over a bounded histogram of
the source's document lengths.  Rates then become whole copies; the rounding
error of one document is carried to the next smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Documents whose rounding errors are settled together.
CHUNK_DOCS = 1000
#: Tasks that the documents of one source are dealt to before they are chunked.
SPREAD = 64
NEWTON_STEPS = 60
_SOURCE = ["source_key", "no_source"]


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``doc``, ``source_key``, ``no_source``, ``size`` for every input row."""
    return docs.select(F.col(key).alias("doc"), F.coalesce(F.col(source), F.lit("")).alias("source_key"),
                       F.col(source).isNull().alias("no_source"), word_count(F.col(text)).alias("size"))


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """Give the sources, by code point and NULL last, the weights in turn."""
    sources = sizes.groupBy(*_SOURCE).agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    place = F.row_number().over(Window.orderBy("no_source", "source_key")) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place % len(weights) + 1))


def share_targets(sources: DataFrame, budget: float, cap: float) -> DataFrame:
    """Add ``target``: ``budget`` times all words, shared by weight.

    No target exceeds ``cap`` times its source's words; what is above is shared
    again by weight, so all uncapped targets are one level times their weight.
    The windows run over one row a source.
    """
    limit = F.col("source_size") * cap
    order = Window.orderBy(limit / F.col("weight"), "no_source", "source_key")
    everything = Window.partitionBy(F.lit(0))
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * budget - before) / rest
    ranked = sources.withColumn("level", level).withColumn("level", F.when(
        F.col("level") * F.col("weight") <= limit, F.struct((limit / F.col("weight")).alias("from"), F.col("level").alias("at"))))
    uncapped = F.min("level").over(everything)["at"] * F.col("weight")
    return ranked.withColumn("target", F.least(limit, F.coalesce(uncapped, limit))).drop("level")


def share_additions(sources: DataFrame, extra: float) -> DataFrame:
    """Add ``target``: the words to add to each source, ``extra`` times all words.

    With its additions a source holds one level times its weight, but never less
    than its own words nor more than twice as many.  The words added at a level
    are a line between the levels where a source starts to grow or is doubled.
    """
    size, weight = F.col("source_size").cast("double"), F.col("weight")
    bends = sources.select(F.explode(F.array(
        F.struct((size / weight).alias("at"), weight.alias("slope"), (-size).alias("base")),
        F.struct((2 * size / weight).alias("at"), (-weight).alias("slope"), (2 * size).alias("base")))).alias("bend"))
    before = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    lines = bends.select("bend.*").groupBy("at").agg(F.sum("slope").alias("slope"), F.sum("base").alias("base")).select(
        "at", F.sum("slope").over(before).alias("slope"), F.sum("base").over(before).alias("base"))
    goal = sources.agg((F.sum(size) * extra).alias("goal"))
    level = lines.crossJoin(F.broadcast(goal)).where("slope > 0 and slope * at + base >= goal").agg(
        F.min(F.struct("at", ((F.col("goal") - F.col("base")) / F.col("slope")).alias("level")))["level"].alias("level"))
    added = F.least(size, F.greatest(F.lit(0.0), F.col("level") * weight - size))
    return sources.crossJoin(F.broadcast(level)).withColumn("target", F.when(F.col("level").isNull(), size).otherwise(added)).drop("level")


def _tilt(bins: Column, target: Column, cap: float) -> Column:
    """Root of sum(words * min(cap, exp(tilt * length))) = target."""
    shortest = F.array_min(F.transform(bins, lambda b: b["length"]))

    def supplied(tilt: Column) -> Column:
        def add(total: Column, b: Column) -> Column:
            rate = F.exp(F.least(tilt * b["length"], F.lit(50.0)))
            return F.struct((total["words"] + b["words"] * F.least(rate, F.lit(cap))).alias("words"),
                            (total["slope"] + F.when(rate < cap, b["words"] * b["length"] * rate).otherwise(0.0)).alias("slope"))
        return F.aggregate(bins, F.struct(F.lit(0.0).alias("words"), F.lit(0.0).alias("slope")), add)

    def newton(state: Column, _: Column) -> Column:
        def move(now: Column) -> Column:
            short = now["words"] < target
            low, high = F.when(short, state["tilt"]).otherwise(state["low"]), F.when(short, state["high"]).otherwise(state["tilt"])
            step = state["tilt"] - (now["words"] - target) / F.when(now["slope"] > 0, now["slope"])
            return F.struct(low.alias("low"), high.alias("high"),
                            F.when((step > low) & (step < high), step).otherwise((low + high) / 2).alias("tilt"))
        return F.transform(F.array(supplied(state["tilt"])), move)[0]

    start = F.struct((F.lit(-50.0) / shortest).alias("low"), (F.lit(2.0 + cap) / shortest).alias("high"), F.lit(0.0).alias("tilt"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, newton, lambda state: state["tilt"])


def balance(sizes: DataFrame, sources: DataFrame, cap: float) -> DataFrame:
    """Add ``tilt`` and ``unit`` (mean document length) to each source.

    Lengths enter the histogram in steps of at most 5%, so a source holds a
    few hundred bins however many documents it has.
    """
    bins = (
        sizes.where("size > 0")
        .groupBy(*_SOURCE, F.floor(F.log(F.col("size").cast("double")) * 20).alias("bin"))
        .agg(F.sum("size").cast("double").alias("words"), F.avg("size").alias("length"))
        .groupBy(*_SOURCE).agg(F.sort_array(F.collect_list(F.struct("length", "words"))).alias("bins"))
    )
    unit = F.col("source_size") / F.col("source_docs")
    scaled = F.transform("bins", lambda b: F.struct((b["length"] / F.col("unit")).alias("length"), b["words"].alias("words")))
    return (
        sources.join(bins, _SOURCE, "left").withColumn("unit", unit).withColumn("bins", scaled)
        .withColumn("tilt", F.coalesce(_tilt(F.col("bins"), F.col("target"), cap), F.lit(0.0))).drop("bins")
    )


def round_to_copies(sizes: DataFrame, sources: DataFrame, cap: int) -> DataFrame:
    """Turn rates into whole copies: every row of ``sizes`` with ``copies``.

    Documents are dealt by hash into chunks of about ``CHUNK_DOCS``, and each
    source's row is there once for each of ``SPREAD`` deals of its documents, so
    a large source spreads over many tasks.  In a chunk, longest first, each document
    takes the copies that bring the running sum closest to its goal.
    """
    deals = sources.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = sizes.withColumn("deal", F.pmod(F.xxhash64("size", "doc"), F.lit(SPREAD)).cast("int"))
    rated = dealt.join(deals, [*_SOURCE, "deal"]).withColumn(
        "rate", F.least(F.lit(float(cap)), F.exp(F.least(F.col("tilt") * F.col("size") / F.col("unit"), F.lit(50.0)))))
    chunk = F.pmod(F.xxhash64("doc", "size"), F.ceil(F.col("source_docs") / CHUNK_DOCS))
    grouped = rated.groupBy(*_SOURCE, chunk.alias("chunk")).agg(
        F.first("source_size").alias("source_size"), F.first("target").alias("target"),
        F.sort_array(F.collect_list(F.struct("size", "doc", "rate")), asc=False).alias("docs"))

    def take(state: Column, d: Column) -> Column:
        goal = d["rate"] * d["size"] + state["owed"]
        copies = F.least(F.lit(cap), F.greatest(F.lit(0), F.when(d["size"] > 0, F.round(goal / d["size"])).otherwise(1).cast("int")))
        return F.struct((goal - copies * d["size"]).alias("owed"), F.array_append(state["copies"], copies).alias("copies"))

    copies = F.aggregate("docs", F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<int>").alias("copies")),
                         take, lambda state: state["copies"])
    return grouped.withColumn("taken", F.explode(F.arrays_zip(F.col("docs").alias("d"), copies.alias("copies")))).select(
        "taken.d.doc", *_SOURCE, "taken.d.size", "source_size", "target", "taken.copies")


def mix_sources(sizes: DataFrame, sources: DataFrame, budget: float = 1.5, cap: int = 2) -> DataFrame:
    """Choose how many copies of each document a mix takes.

    ``sizes`` comes from :func:`measure`, ``sources`` adds a positive
    ``weight`` to ``source_size`` and ``source_docs``.  One row comes out for
    each row that goes in; documents without words get one copy, as they cost
    nothing.  The same input gives the same mix.
    """
    return round_to_copies(sizes, balance(sizes, share_targets(sources, budget, float(cap)), float(cap)), cap)


def repeat_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), extra: float = 0.5) -> DataFrame:
    """The documents with the extra copies that bring sources to their weights.

    Every document stays once; ``extra`` times all words are added as second
    copies, to the sources that hold less than their weight asks for.  Rows that
    agree in id, source and length get the same number of copies.
    """
    sizes = measure(docs).checkpoint()
    sources = share_additions(cyclic_weights(sizes, weights).checkpoint(), extra)
    extra_copies = round_to_copies(sizes, balance(sizes, sources, 1.0), 1)
    extra_copies = extra_copies.groupBy("doc", *_SOURCE, "size").agg(F.min("copies").alias("copies"))
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.coalesce("source", F.lit("")).alias("name"),
                        F.col("source").isNull().alias("none"), word_count(F.col("text")).alias("words"))
    match = (F.col("id").eqNullSafe(F.col("doc")) & (F.col("name") == F.col("source_key"))
             & (F.col("none") == F.col("no_source")) & (F.col("words") == F.col("size")))
    return keyed.join(extra_copies, match).select(
        "row", F.explode(F.array_repeat(F.lit(0), F.when(F.col("size") > 0, F.col("copies") + 1).otherwise(1)))).select("row.*")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from every document so that the sources meet their weights."""
    sizes = measure(spark.read.parquet(f"{folder}/documents.parquet")).checkpoint()
    mixed = mix_sources(sizes, cyclic_weights(sizes))
    return mixed.select(F.col("doc").alias("doc_id"), "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "copies")
