"""Document quality by attention-based multiple-instance learning.

Labels exist for whole documents only, while a fault often sits in part of
one.  So a document is a bag of passages.  Each passage is encoded, gated
attention gives it a weight, and the weighted mean of the encodings is scored.
Encoder, attention and score are learnt together from the documents' labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words of a passage.
PASSAGE = 50
#: Labelled documents that the model learns from, at most (drawn by hash of the key).
TRAINING_DOCS = 4000
#: Size of a passage's encoding and of its attention layer.
ENCODING, ATTENTION = 24, 12
STEPS, LEARNING_RATE = 250, 0.02
#: Score from which a document is predicted to be good.
GOOD = 0.3
#: Bytes of text read at once.
BLOCK = 4_000_000
_SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]


def _byte_classes() -> np.ndarray:
    """Class of each byte: every ASCII sign by itself, then lower case, upper case, digits, line ends, other space, beyond ASCII."""
    other = np.full(256, 4)
    for kind, (low, high) in enumerate([(97, 123), (65, 91), (48, 58), (10, 11)]):
        other[low:high] = kind
    other[128:] = 5
    classes = other + len(_SIGNS)
    classes[_SIGNS] = np.arange(len(_SIGNS))
    return classes


_CLASSES = _byte_classes()
KINDS = int(_CLASSES.max()) + 1
#: Random values of byte pairs; their sum over a word stands for the word.
_PAIRS = np.random.default_rng(1).integers(0, 1 << 63, 1 << 16, dtype=np.uint64)


def _repeats(passage: np.ndarray, item: np.ndarray, passages: int) -> np.ndarray:
    """How many items of each passage stand in it before."""
    order = np.lexsort((item, passage))
    passage, item = passage[order], item[order]
    return np.bincount(passage[1:][(item[1:] == item[:-1]) & (passage[1:] == passage[:-1])], minlength=passages)


def passage_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the number of the text it belongs to.

    They are the shares of byte classes, the passage's length in words, their
    mean length, and the shares of words and of word pairs that the passage
    repeats.  A text without words is one passage without words.
    """
    data = [t.encode("utf-8", "surrogatepass") + b" " for t in texts]
    raw = np.frombuffer(b"".join(data), dtype=np.uint8)
    ends = np.cumsum([len(d) for d in data])
    inside = (raw != 32) & ((raw < 9) | (raw > 13))
    first = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    size = np.flatnonzero(inside & ~np.concatenate([inside[1:], [False]])) + 1 - first
    text = np.searchsorted(ends, first, side="right")
    words = np.bincount(text, minlength=len(texts))
    place = np.arange(len(first)) - (np.cumsum(words) - words)[text]
    passages = np.maximum(-(-words // PASSAGE), 1)
    base = np.cumsum(passages) - passages
    passage, total = base[text] + place // PASSAGE, int(passages.sum())
    # A passage's bytes run up to the next passage's first word.
    begin = np.zeros(total, dtype=np.int64)
    begin[base] = np.concatenate([[0], ends[:-1]])
    later = np.flatnonzero((place % PASSAGE == 0) & (place > 0))
    begin[passage[later]] = first[later]
    length = np.diff(np.append(begin, len(raw)))
    kinds = np.bincount(np.repeat(np.arange(total), length) * KINDS + _CLASSES[raw], minlength=total * KINDS).reshape(total, KINDS)
    count = np.maximum(np.bincount(passage, minlength=total), 1)
    mean = np.bincount(passage, weights=size, minlength=total) / count
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_PAIRS[raw[:-1].astype(np.int64) << 8 | raw[1:]])])
    word = sums[first + size] - sums[first]
    together = np.flatnonzero(passage[1:] == passage[:-1])
    pairs = word[together] * np.uint64(3) + word[together + 1]
    table = np.column_stack([
        np.sqrt(kinds / length[:, None]), np.log(count) / 4, np.log1p(mean) / 3,
        _repeats(passage, word, total) / count, _repeats(passage[together], pairs, total) / count])
    return table.astype(np.float32), np.repeat(np.arange(len(texts)), passages)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageModel:
    """Encoder, gated attention and score of bags of passages.

    ``weights`` holds the layers; passages of a bag stand together.
    """

    def __init__(self, features: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (features + 1, ENCODING), "tell": (ENCODING, ATTENTION), "gate": (ENCODING, ATTENTION), "attend": (ATTENTION,), "score": (ENCODING,)}
        self.weights = {name: rng.normal(size=shape) / np.sqrt(shape[0]) for name, shape in shapes.items()} | {"bias": np.zeros(1)}

    def read(self, table: np.ndarray, owner: np.ndarray) -> dict[str, np.ndarray]:
        """Layers' values; among them ``share``, each passage's weight in its bag, and ``score``."""
        w, starts = self.weights, np.flatnonzero(np.diff(owner, prepend=-1))
        table = np.column_stack([table, np.ones(len(table))])
        code = np.tanh(table @ w["encode"])
        told, gate = np.tanh(code @ w["tell"]), _sigmoid(code @ w["gate"])
        pull = (told * gate) @ w["attend"]
        pull = np.exp(pull - np.maximum.reduceat(pull, starts)[owner])
        share = pull / np.add.reduceat(pull, starts)[owner]
        bag = np.add.reduceat(code * share[:, None], starts)
        return {"table": table, "code": code, "told": told, "gate": gate, "share": share, "bag": bag, "score": _sigmoid(bag @ w["score"] + w["bias"])}

    def slopes(self, seen: dict[str, np.ndarray], owner: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss in every layer."""
        w, code, share = self.weights, seen["code"], seen["share"]
        miss = (seen["score"] - label) / len(label)
        to_bag = (miss[:, None] * w["score"])[owner]
        worth = (code * to_bag).sum(axis=1)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        pull = share * (worth - np.add.reduceat(share * worth, starts)[owner])
        to_told = pull[:, None] * w["attend"] * seen["gate"] * (1 - seen["told"] ** 2)
        to_gate = pull[:, None] * w["attend"] * seen["told"] * seen["gate"] * (1 - seen["gate"])
        to_code = (share[:, None] * to_bag + to_told @ w["tell"].T + to_gate @ w["gate"].T) * (1 - code ** 2)
        return {"encode": seen["table"].T @ to_code, "tell": code.T @ to_told, "gate": code.T @ to_gate,
                "attend": (seen["told"] * seen["gate"]).T @ pull, "score": seen["bag"].T @ miss, "bias": miss.sum(keepdims=True)}

    def fit(self, table: np.ndarray, owner: np.ndarray, label: np.ndarray) -> PassageModel:
        """Learn from labelled bags, all at once, with Adam steps."""
        means = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for step in range(1, STEPS + 1):
            slopes = self.slopes(self.read(table, owner), owner, label)
            for name, slope in slopes.items():
                mean, square = means[name]
                mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
                means[name] = mean, square
                self.weights[name] = self.weights[name] - LEARNING_RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return self


def text_blocks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``BLOCK`` characters; a longer text stands alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > BLOCK:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def train_quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                        most: int = TRAINING_DOCS) -> PassageModel:
    """Learn from the texts of documents labelled 1 (good) or 0.

    Takes about ``most`` labelled keys at most, drawn by hash, so the model and
    what it learns from stay small; each of their texts counts whole.  Rows
    without key or label teach nothing.  Without any label all scores are 0.5.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).where("key is not null and label is not null")
    part = most / max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < F.lit(1_000_000 * part))
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low, high in text_blocks(list(batch["text"])):
                block = batch.iloc[low:high]
                table, owner = passage_features(list(block["text"]))
                yield pd.DataFrame({"order": block["order"], "label": block["label"], "table": [
                    part.tobytes() for part in np.split(table, np.searchsorted(owner, np.arange(1, len(block))))]})

    # The chosen labels are few whatever the corpus holds, so they go to every task.
    rows = texts.join(F.broadcast(chosen), "key").select(F.xxhash64("key", "text").alias("order"), "label", "text")
    read = rows.mapInPandas(encode, "order long, label double, table binary").toPandas().sort_values(["order", "label"])
    tables = [np.frombuffer(t, dtype=np.float32).reshape(-1, KINDS + 4) for t in read["table"]]
    model = PassageModel(KINDS + 4)
    if not tables:
        model.weights["score"] = np.zeros(ENCODING)
        return model
    owner = np.repeat(np.arange(len(tables)), [len(t) for t in tables])
    return model.fit(np.concatenate(tables), owner, read["label"].to_numpy())


def score_quality(docs: DataFrame, model: PassageModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``attention`` to documents.

    ``attention`` is the weight of each passage in the score, in text order.
    NULL and empty texts are one passage without words.  Only the text is read;
    columns of these names are replaced.
    """
    @F.pandas_udf("score double, attention array<float>")
    def read(column: pd.Series) -> pd.DataFrame:
        texts, scores, shares = [t or "" for t in column], [np.zeros(0)], []
        for low, high in text_blocks(texts):
            table, owner = passage_features(texts[low:high])
            seen = model.read(table, owner)
            scores.append(seen["score"])
            shares += np.split(seen["share"].astype(np.float32), np.searchsorted(owner, np.arange(1, high - low)))
        return pd.DataFrame({"score": np.concatenate(scores), "attention": shares})

    kept = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("score", "attention")]
    return docs.select(F.struct("*").alias("row"), read(text).alias("found")).select(*kept, "found.*")


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: a fifth, by checksum of its key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from a model that never saw the held-out ones' labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_quality(docs.select("doc_id", "text"), train_quality_model(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
