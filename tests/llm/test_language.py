"""Memory and work that reading texts for their language takes."""

import tracemalloc

from pyspark.sql import functions as F

from skyledger.llm import language


def test_long_batches_are_read_in_small_blocks():
    texts = ["the quick brown fox jumps over it " * 60] * 1000
    tracemalloc.start()
    for low, high in language._blocks(texts):
        language._cells(texts[low:high])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 15_000_000


def test_counting_votes_reads_every_text_once(spark):
    docs = spark.createDataFrame([(x, "a", "", t) for x, t in (("en", "the cat and the dog"), ("de", "der Hund und die Katze"), ("en", "12"))],
                                 "lang string, host string, site string, text string")
    names, model = language.train_text_model(docs)
    votes = language.host_votes(language.text_evidence(docs, names, model), F.col("letters") >= 3, len(names))
    assert [tuple(r) for r in votes.collect()] == [("a", "", 1.0, 1.0)]
    assert votes._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
