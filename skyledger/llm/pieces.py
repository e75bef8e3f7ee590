"""Encode text as vocabulary pieces and decode it again.

The pieces come from a SentencePiece model file, which is only read.  White
space becomes part of the pieces, and text is cut into words before each space.
Every distinct word becomes a lattice: its substrings up to the longest piece
are joined with the piece table, the matching edges are grouped by the place
where they end, and a Viterbi fold over those places keeps the best path.
Characters that no piece covers are written as byte pieces, so decoding gives
back the text exactly.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
_SPACE_CODE, _NO_CODE = np.uint32(0x2581), np.uint32(0xFFFFFFFF)
#: Words: cut before each run of spaces and around each line break.
WORD = re.compile(r"\n|\x20*[^\x20\n]+|\x20+")
#: Characters of distinct words that form one lattice; bounds a task's memory.
LATTICE_CHARS = 100_000
#: Distinct words whose pieces a task remembers.
REMEMBERED_WORDS = 300_000
_FILTER_BITS = 22


def _mixed(codes: np.ndarray) -> np.ndarray:
    x = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ x >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(0xC2B2AE3D27D4EB4F, exponent, 1 << 64))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def read_pieces(path: str) -> pd.DataFrame:
    """Pieces of a model file: ``id``, ``piece``, ``score``, ``byte`` (-1: text).

    Scores are log-probabilities.  A file made by pair merging holds merge ranks
    (0, -1, -2, ...) in their place; by Zipf's law these become the
    log-probabilities of pieces in order of frequency.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    rows = [(i, model.id_to_piece(i), model.get_score(i), int(model.id_to_piece(i)[1:-1], 16) if model.is_byte(i) else -1)
            for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    pieces = pd.DataFrame(rows, columns=["id", "piece", "score", "byte"])
    if (pieces["score"] == pieces["score"].round()).all():
        pieces["score"] = -np.log((10 - pieces["score"]) * np.log(len(pieces)))
    return pieces


class PieceTable:
    """Pieces keyed by a hash of their characters, for joins with substrings."""

    def __init__(self, pieces: pd.DataFrame):
        text, byte = pieces[pieces["byte"] < 0], pieces[pieces["byte"] >= 0]
        keys = np.zeros(len(text), dtype=np.uint64)
        for i, piece in enumerate(text["piece"]):
            g = _mixed(_codes(piece))[::-1]
            keys[i] = np.sum(g * np.array([_power(k) for k in range(len(g))], dtype=np.uint64), dtype=np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], text["id"].to_numpy(np.int32)[order]
        self.scores = text["score"].to_numpy(np.float64)[order]
        self.longest = int(text["piece"].str.len().max())
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[keys >> np.uint64(64 - _FILTER_BITS)] = True
        self.unknown = float(text["score"].min()) - 10.0
        self.byte_ids = np.zeros(256, dtype=np.int32)
        self.byte_ids[byte["byte"]] = byte["id"]
        plain = {i: p.replace(SPACE, " ").encode() for i, p in zip(text["id"], text["piece"], strict=True)}
        plain |= {i: bytes([b]) for i, b in zip(byte["id"], byte["byte"], strict=True)}
        spelled = [plain.get(i, b"") for i in range(int(pieces["id"].max()) + 1)]
        self.sizes = np.array([len(x) for x in spelled])
        self.starts, self.letters = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(spelled), dtype=np.uint8)

    def _edges(self, codes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece and score of the substring of each length that ends at each character."""
        levels = min(self.longest, int(place.max(initial=0)) + 1)
        ids = np.full((levels, len(codes)), -1, dtype=np.int32)
        scores = np.full((levels, len(codes)), -np.inf, dtype=np.float32)
        mixed, key = _mixed(codes), np.zeros(len(codes), dtype=np.uint64)
        for length in range(1, levels + 1):
            ends = np.flatnonzero(place >= length - 1)
            key[ends] += mixed[ends - (length - 1)] * _power(length - 1)
            ends = ends[self.maybe[key[ends] >> np.uint64(64 - _FILTER_BITS)]]
            row = np.minimum(np.searchsorted(self.keys, key[ends]), len(self.keys) - 1)
            hit = self.keys[row] == key[ends]
            ids[length - 1, ends[hit]], scores[length - 1, ends[hit]] = self.ids[row[hit]], self.scores[row[hit]]
        scores[0, ids[0] < 0] = self.unknown
        return ids, scores

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of the best path of each word, end to end, and their number.

        Of equally good paths the one with the longer last piece wins.
        """
        raw, lengths = _codes("".join(words)), np.array([len(w) for w in words], dtype=np.int64)
        codes = np.where(raw == 32, _SPACE_CODE, np.where(raw == _SPACE_CODE, _NO_CODE, raw))
        starts = np.cumsum(lengths) - lengths
        place = np.arange(len(codes)) - np.repeat(starts, lengths)
        edge_ids, edge_scores = self._edges(codes, place)
        total, came = np.zeros(len(codes)), np.ones(len(codes), dtype=np.int64)
        order = np.argsort(place, kind="stable")
        bounds = np.searchsorted(place[order], np.arange(int(lengths.max(initial=0)) + 1))
        for p, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
            here = order[low:high]
            best, pick = np.full(len(here), -np.inf), np.ones(len(here), dtype=np.int64)
            for length in range(1, min(p + 1, len(edge_ids)) + 1):
                score = edge_scores[length - 1, here] + (total[here - length] if p >= length else 0.0)
                better = (score >= best) & (score > -np.inf)
                best[better], pick[better] = score[better], length
            total[here], came[here] = best, pick
        used, at = np.zeros(len(codes), dtype=bool), (starts + lengths - 1)[lengths > 0]
        while len(at):
            used[at] = True
            back = at - came[at]
            at = back[place[at] >= came[at]]
        ends = np.flatnonzero(used)
        ids, owner = edge_ids[came[ends] - 1, ends], np.repeat(np.arange(len(words)), lengths)[ends]
        if (ids < 0).any():
            spelled = [[i] if i >= 0 else self.byte_ids[list(chr(raw[e]).encode("utf-8", "surrogatepass"))]
                       for i, e in zip(ids, ends, strict=True)]
            owner, ids = np.repeat(owner, [len(x) for x in spelled]), np.concatenate(spelled).astype(np.int32)
        return ids, np.bincount(owner, minlength=len(words))

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text that the pieces were made from."""
        return self.letters[_spread(self.starts[ids], self.sizes[ids])].tobytes()


class WordMemory:
    """Pieces of the words met so far, bounded in number."""

    def __init__(self, table: PieceTable):
        self.table = table
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.flat, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Pieces of each text."""
        split = [WORD.findall(t) for t in texts]
        if len(self.rows) > REMEMBERED_WORDS:
            self._forget()
        new = list(dict.fromkeys(w for words in split for w in words if w not in self.rows))
        parts, size, block = [], 0, []
        for word in [*new, None]:
            if block and (word is None or size > LATTICE_CHARS):
                parts.append(self.table.encode_words(block))
                block, size = [], 0
            if word is not None:
                block.append(word)
                size += len(word)
        if parts:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
            self.flat = np.concatenate([self.flat, *(ids for ids, _ in parts)])
            self.counts = np.concatenate([self.counts, *(n for _, n in parts)])
            self.starts = np.cumsum(self.counts) - self.counts
        rows = [np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words)) for words in split]
        return [self.flat[_spread(self.starts[r], self.counts[r])] for r in rows]


def encode_documents(docs: DataFrame, model: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns the key, ``n_pieces``, ``pieces`` (ids), ``decoded_sha256`` (of the
    decoded text) and ``exact``, whether it equals the input.  NULL text counts
    as empty and has no pieces.  ``model`` is a SentencePiece file with byte
    pieces, by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    Other columns are not read; repeated rows stay.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    shared = docs.sparkSession.sparkContext.broadcast(PieceTable(read_pieces(path)))
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory = WordMemory(shared.value)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.iloc[first:first + 500]
                pieces = memory.encode(list(part["text"]))
                decoded = [shared.value.decode(ids) for ids in pieces]
                yield pd.DataFrame({
                    "key": part["key"].to_numpy(), "n_pieces": [len(ids) for ids in pieces], "pieces": pieces,
                    "decoded_sha256": [hashlib.sha256(d).hexdigest() for d in decoded],
                    "exact": [d == t.encode("utf-8", "surrogatepass") for d, t in zip(decoded, part["text"], strict=True)]})

    narrow = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return narrow.mapInPandas(encode, f"key {kind}, n_pieces long, pieces array<int>, decoded_sha256 string, exact boolean").withColumnRenamed("key", key)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of every document."""
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"))
