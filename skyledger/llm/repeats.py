"""Remove passages that repeat across documents, byte for byte.

Every 50-byte string that also starts in a document with a smaller id is
removed.  Equal strings choose the same anchor, the 20-byte substring with the
smallest hash inside them, so strings that can be equal are dealt to one task by
their anchor.  There a difference-cover suffix sort names them: triples at two
of three positions are sorted, names of names are sorted in turn until they span
the string, the remaining positions follow from their neighbour's name, and
equal neighbours in that order are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LENGTH = 50
ANCHOR = 20
_CHOICES = LENGTH - ANCHOR + 1
#: Bytes of text, and passages, that a task handles at once.
BLOCK, PASSAGES = 4_000_000, 50_000
#: Parts that anchors are dealt into, so that passages of an anchor stay together.
PARTS = 1 << 24


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


def find_anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of each text: text number, key and place.

    An anchor serves a run of neighbouring strings; ``place`` packs the start of
    the first, the anchor's distance from it and the run's length less one.  The
    key holds 48 bits of the anchor's hash, then 8 bits each of a hash of the 15
    bytes before and after it: equal strings agree on one of these sides.
    """
    raw = b"".join(texts) + bytes(LENGTH + 8)
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    starts = np.cumsum(lengths) - lengths
    n = int(lengths.sum())
    words = np.empty(n + LENGTH, dtype=np.uint64)
    for s in range(8):
        part = np.frombuffer(raw, dtype="<u8", offset=s, count=(len(raw) - s) // 8)
        words[s::8] = part[:len(words[s::8])]
    hashes = _mix(words[:n + 30] ^ _mix(words[8:n + 38] ^ _mix(words[12:n + 42])))
    low = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(n + 30, dtype=np.uint64)
    width = 1
    while 2 * width <= _CHOICES:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = _CHOICES - width
    low = np.minimum(low[:len(low) - rest], low[rest:]) if rest else low
    own = np.repeat(np.arange(len(texts)), lengths)
    first = np.flatnonzero(np.arange(n) + LENGTH <= (starts + lengths)[own])
    anchor = (low[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (own[first[1:]] != own[first[:-1]])])) if len(first) else first
    count = np.diff(np.concatenate([new, [len(first)]]))
    first, anchor = first[new], anchor[new]
    place = (first - starts[own[first]]) << 10 | (anchor - first) << 5 | count - 1
    before = _mix(words[np.maximum(anchor - 15, 0)] ^ _mix(words[np.maximum(anchor - 8, 0)]))
    after = _mix(words[anchor + ANCHOR] ^ _mix(words[anchor + ANCHOR + 7]))
    sides = before >> np.uint64(56) << np.uint64(8) | after >> np.uint64(56)
    return own[first], hashes[anchor] << np.uint64(16) | sides, place


def _rank(*parts: np.ndarray) -> np.ndarray:
    """Place of each row of several columns among the distinct rows."""
    rank = parts[0].astype(np.uint64)
    for part in parts[1:]:
        rank = np.unique(rank << np.uint64(32) | part.astype(np.uint64), return_inverse=True)[1].astype(np.uint64)
    return rank


def name_strings(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Names of the 50-byte strings at ``starts``: equal names, equal strings.

    Strings are only compared at equal places modulo three, which the caller
    arranges by aligning passages on their anchors.
    """
    data = np.concatenate([data, np.zeros(3 * LENGTH, dtype=np.uint8)]).astype(np.uint32)
    triples = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    size = len(data) - 2 * LENGTH
    sampled = np.flatnonzero(np.arange(size) % 3 != 0)
    names = triples
    for span in (3, 9):
        wider = np.zeros(len(data), dtype=np.uint64)
        wider[sampled] = _rank(names[sampled], names[sampled + span], names[sampled + 2 * span])
        names = wider
    here = starts % 3 != 0
    named = np.zeros(len(starts), dtype=np.uint64)
    at = starts[here]
    own = _rank(names[at], names[at + 21], data[at + 48] << 8 | data[at + 49])
    at = starts[~here]
    rest = _rank(names[at + 1], names[at + 22], data[at] << 8 | data[at + 49])
    named[here], named[~here] = own * np.uint64(2), rest * np.uint64(2) + np.uint64(1)
    return named


def repeated_strings(passages: pd.DataFrame) -> np.ndarray:
    """For each passage a bit mask of the strings that an earlier document has.

    ``passages`` holds ``doc``, ``place`` and ``passage``, the bytes of the
    anchor's whole run; all passages of an anchor are present.
    """
    place = passages["place"].to_numpy()
    ahead, count = place >> 5 & 31, (place & 31) + 1
    keys = [(p, a) for p, a in zip(passages["passage"], ahead, strict=True)]
    code, distinct = pd.factorize(pd.Series(keys, dtype=object))
    sizes = np.array([len(p) for p, _ in distinct])
    shift = np.array([a for _, a in distinct])
    room = (sizes + 4) // 3 * 3 + 3
    base = np.cumsum(room) - room
    begin = base + (-shift) % 3
    data = np.zeros(int(room.sum()), dtype=np.uint8)
    letters = np.frombuffer(b"".join(p for p, _ in distinct), dtype=np.uint8)
    data[np.arange(len(letters)) + np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)] = letters
    runs = sizes - LENGTH + 1
    offset = np.arange(int(runs.sum())) - np.repeat(np.cumsum(runs) - runs, runs)
    names = _rank(np.zeros(len(offset)), name_strings(data, np.repeat(begin, runs) + offset)).astype(np.int64)
    doc = passages["doc"].to_numpy()
    oldest = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(oldest, code, doc)
    earliest = np.full(int(names.max(initial=-1)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, names, np.repeat(oldest, runs))
    step = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    string = np.repeat((np.cumsum(runs) - runs)[code], count) + step
    hit = earliest[names[string]] < np.repeat(doc, count)
    return np.add.reduceat(hit.astype(np.int64) << step, np.cumsum(count) - count)


def _planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes ...: similar numbers compress well."""
    return values.astype("<i8").view("u1").reshape(-1, 8).T.tobytes()


def _from_planes(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, dtype="u1").reshape(8, -1).T.copy().view("<i8").ravel()


def _anchor_blocks(batches: Iterator[pd.DataFrame], shares: int) -> Iterator[pd.DataFrame]:
    """Anchors of a few megabytes of text, packed in one row for each share."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc, text in [*zip(batch["doc"], batch["text"], strict=True), (None, None)]:
            if texts and (text is None or size > BLOCK):
                own, key, place = find_anchors(texts)
                share = (key >> np.uint64(16)) % np.uint64(shares)
                order = np.argsort(share, kind="stable")
                doc_of, key, place = np.array(ids, dtype=np.int64)[own[order]], key[order], place[order]
                names, cuts = np.unique(share[order], return_index=True)
                ends = [*cuts[1:], len(order)]
                yield pd.DataFrame({
                    "share": names.astype(np.int32), "docs": [_planes(doc_of[a:b]) for a, b in zip(cuts, ends, strict=True)],
                    "keys": [key[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)],
                    "places": [_planes(place[a:b]) for a, b in zip(cuts, ends, strict=True)]})
                ids, texts, size = [], [], 0
            if text is not None:
                ids.append(doc)
                texts.append(bytes(text))
                size += len(text)


def _in_two_documents(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    order = np.argsort(key)
    sorted_key, sorted_doc = key[order], doc[order]
    start = np.flatnonzero(np.concatenate([[True], sorted_key[1:] != sorted_key[:-1]]))
    several = np.minimum.reduceat(sorted_doc, start) < np.maximum.reduceat(sorted_doc, start)
    out = np.empty(len(key), dtype=bool)
    out[order] = np.repeat(several, np.diff([*start, len(key)]))
    return out


def _shared_anchors(rows: pd.DataFrame) -> pd.DataFrame:
    """Anchors of one share that could belong to a string of two documents."""
    doc, place = (np.concatenate([_from_planes(x) for x in rows[c]]) for c in ("docs", "places"))
    key = np.frombuffer(b"".join(rows["keys"]), dtype=np.uint64)
    use = _in_two_documents(key >> np.uint64(8), doc)
    use |= _in_two_documents(key & ~np.uint64(0xFF00), doc)
    return pd.DataFrame({"doc": doc[use], "part": (key[use] >> np.uint64(16)).astype(np.int64) % PARTS, "place": place[use]})


def _passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc, text, parts, places in zip(batch["doc"], batch["text"], batch["parts"], batch["places"], strict=True):
            if len(places):
                text = bytes(text)
                first = np.asarray(places) >> 10
                last = first + (np.asarray(places) & 31) + LENGTH
                yield pd.DataFrame({"doc": doc, "part": parts, "place": places,
                                    "passage": [text[a:b] for a, b in zip(first, last, strict=True)]})


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare passages sorted by part, whole parts at a time."""
    held: list[pd.DataFrame] = []
    for batch in _with_end(batches):
        if batch is not None:
            held.append(batch)
            if sum(map(len, held)) < PASSAGES:
                continue
        if not held:
            continue
        rows = pd.concat(held, ignore_index=True)
        cut = len(rows) if batch is None else int(np.searchsorted(rows["part"].to_numpy(), rows["part"].iloc[-1]))
        held = [rows.iloc[cut:]] if cut < len(rows) else []
        if cut:
            ready = rows.iloc[:cut]
            mask = repeated_strings(ready)
            yield pd.DataFrame({"doc": ready["doc"], "first": ready["place"].to_numpy() >> 10, "mask": mask})[mask != 0]


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def _cut(text: bytes, firsts: np.ndarray, masks: np.ndarray) -> tuple[int, int, bytes]:
    """Bytes removed, runs removed, and the text that stays."""
    edge = np.zeros(len(text) + 1, dtype=np.int64)
    for bit in range(32):
        at = firsts[masks >> bit & 1 == 1] + bit
        np.add.at(edge, at, 1)
        np.add.at(edge, at + LENGTH, -1)
    gone = np.cumsum(edge[:-1]) > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return int(gone.sum()), runs, np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut repeated passages out of every document.

    Returns the key, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept``, the bytes that stay.  Texts count as UTF-8 bytes, NULL as empty;
    documents under 50 bytes never lose anything.  A repeat is judged on the
    input, so of a passage's copies the one with the smallest key stays.  Keys
    are integers; rows without a key count as one document before all others.
    Of rows that repeat a key, none makes the others' passages repeats.
    """
    # A key that cannot be NULL keeps Spark from filtering some uses of the dealt
    # texts and not others, so that one shuffle serves them all.
    no_key = F.lit(int(np.iinfo(np.int64).min))
    shape = docs.select(F.coalesce(F.col(key).cast("long"), no_key).alias("doc"), F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("text"))
    digests = shape.select("doc", F.sha2("text", 256).alias("digest")).checkpoint()
    first = digests.groupBy("digest").agg(F.min("doc").alias("original"))
    copies = digests.join(first, "digest").where("doc > original").select(F.col("doc").alias("copy")).distinct().checkpoint()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = shape.repartition(parts, "doc")
    shares = 4 * parts
    # An anti join would be moved below the deal and shuffle the texts once more.
    originals = dealt.join(copies, F.col("doc") == F.col("copy"), "left").where("copy is null").select("doc", "text")
    blocks = originals.mapInPandas(
        lambda batches: _anchor_blocks(batches, shares), "share int, docs binary, keys binary, places binary")
    shared = blocks.groupBy("share").applyInPandas(_shared_anchors, "doc long, part int, place long")
    wanted = shared.groupBy("doc").agg(F.collect_list("part").alias("parts"), F.collect_list("place").alias("places"))
    passages = dealt.join(wanted, "doc").mapInPandas(_passages, "doc long, part int, place long, passage binary")
    found = passages.repartition(parts, "part").sortWithinPartitions("part").mapInPandas(_compared, "doc long, first long, mask long")
    cuts = found.groupBy("doc").agg(F.collect_list("first").alias("firsts"), F.collect_list("mask").alias("masks"))

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, body, copy, firsts, masks in batch.itertuples(index=False):
                body = bytes(body)
                if copy and len(body) >= LENGTH:
                    rows.append((doc, len(body), len(body), 1, b""))
                elif firsts is None:
                    rows.append((doc, len(body), 0, 0, body))
                else:
                    rows.append((doc, len(body), *_cut(body, np.asarray(firsts), np.asarray(masks))))
            yield pd.DataFrame(rows, columns=["key", "n_bytes", "n_removed", "n_spans", "kept"])

    marked = dealt.join(copies, F.col("doc") == F.col("copy"), "left").join(cuts, "doc", "left").select(
        "doc", "text", F.col("copy").isNotNull().alias("copied"), "firsts", "masks")
    return marked.mapInPandas(apply, "key long, n_bytes long, n_removed long, n_spans long, kept binary").withColumn("key", F.nullif("key", no_key)).withColumnRenamed("key", key)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages take from every document, and a digest of the rest."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
