"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A vector's code holds the sign of each dimension.  Codes are cut into segments,
and each segment is indexed by value.  When two codes differ in few bits, some
segment differs in very few, so queries look up segment values within a radius
that grows until the k-th verified distance is provably the k-th smallest.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEGMENT_BITS = 16


def sign_codes(vectors: DataFrame, key: str, vector: str, bits: int) -> DataFrame:
    """``id`` and ``code``, an integer for each 16 dimensions; bits are 1 above 0.

    NULL vectors are left out; missing or NULL dimensions count as 0.
    """
    def segment(first: int) -> Column:
        parts = [F.when(F.coalesce(F.try_element_at(F.col(vector), F.lit(first + i + 1)), F.lit(0.0)) > 0, 1 << i).otherwise(0)
                 for i in range(min(SEGMENT_BITS, bits - first))]
        return sum(parts[1:], parts[0])

    return vectors.where(F.col(vector).isNotNull()).select(
        F.col(key).alias("id"), F.array(*[segment(s) for s in range(0, bits, SEGMENT_BITS)]).alias("code"))


def _distance(segments: int) -> Column:
    return sum((F.bit_count(F.col("code")[i].bitwiseXOR(F.col("query_code")[i])) for i in range(1, segments)),
               F.bit_count(F.col("code")[0].bitwiseXOR(F.col("query_code")[0])))


def probes(queries: DataFrame, radius: int, segments: int) -> DataFrame:
    """Segment values exactly ``radius`` bits away from each query's own.

    ``queries`` holds ``query_code`` and ``bound``, the distance of the last code
    that counts so far, or NULL.  A code within the bound that no smaller radius
    finds has a segment at this radius among the first ``bound - radius *
    segments + 1``, so the others are not looked up.
    """
    masks = [sum(1 << i for i in bits) for bits in combinations(range(SEGMENT_BITS), radius)]
    parts = queries.select("query_code", "bound", F.posexplode("query_code").alias("segment", "part"))
    return parts.where(F.col("bound").isNull() | (F.col("segment") + radius * segments <= F.col("bound"))).select(
        "query_code", "bound", "segment", F.explode(F.transform(F.lit(masks), lambda m: F.col("part").bitwiseXOR(m))).alias("value"))


def codes_at(index: DataFrame, queries: DataFrame, radius: int, segments: int) -> DataFrame:
    """Codes within each query's bound whose closest segment is ``radius`` bits away."""
    # A code is taken at its closest segment, the first of equals, so once only.
    apart = F.array(*[F.bit_count(F.col("code")[i].bitwiseXOR(F.col("query_code")[i])) for i in range(segments)])
    near = F.col("bound").isNull() | (_distance(segments) <= F.col("bound"))
    hits = probes(queries, radius, segments).join(index, ["segment", "value"]).where(
        near & (F.array_min(apart) == radius) & (F.array_position(apart, radius) == F.col("segment") + 1))
    return hits.select("query_code", "code", _distance(segments).alias("distance"))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` codes closest to each query: ``query_id``, ``rank``, ``id``, ``distance``.

    A query never finds its own id; equal distances rank by id.  Fewer rows come
    out only where fewer codes exist.  Equal codes are looked up once and bring
    their ``k + 1`` smallest ids, which no result can go beyond.  Once a query has
    enough codes, only those that are as close as its last one are taken.
    """
    segments = len(codes.select("code").head()["code"]) if codes.head(1) else 0
    if not segments:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, id long, distance int")
    salt = F.pmod(F.xxhash64("id"), F.lit(64))
    for part in (["code", salt], ["code"]):
        codes = codes.withColumn("place", F.row_number().over(Window.partitionBy(*part).orderBy("id"))).where(F.col("place") <= k + 1)
    members = codes.select("code", "id").checkpoint()
    distinct = members.select("code").distinct().checkpoint()
    index = distinct.select("code", F.posexplode("code").alias("segment", "value"))
    asked = queries.groupBy(F.col("code").alias("query_code")).agg(F.count("*").alias("n")).drop("n").checkpoint()
    # A code stands for one id at least, so k + 1 codes within reach always suffice.
    wanted = min(k + 1, distinct.count())
    open_queries, found = asked.withColumn("bound", F.lit(None).cast("int")), None
    for radius in range(SEGMENT_BITS + 1):
        hits = codes_at(index, open_queries, radius, segments)
        if found is not None:
            hits = hits.union(found)
        # Ties at the last place stay, as ids and not codes decide between them.
        found = hits.withColumn("place", F.rank().over(Window.partitionBy("query_code").orderBy("distance"))).where(
            F.col("place") <= wanted).drop("place").checkpoint()
        bounds = found.groupBy("query_code").agg(F.when(F.count("*") >= wanted, F.max("distance")).alias("bound"))
        open_queries = asked.join(bounds, "query_code", "left").where(
            F.col("bound").isNull() | (F.col("bound") >= segments * (radius + 1))).checkpoint()
        if not open_queries.head(1):
            break
    answers = found.join(members, "code").join(queries.select(F.col("id").alias("query_id"), F.col("code").alias("query_code")), "query_code")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return answers.where("id <> query_id").withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest codes of every twentieth vector among all vectors."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    size = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    codes = sign_codes(vectors, "vec_id", "embedding", size).checkpoint()
    return nearest_codes(codes, codes.where("id % 20 = 0"))
