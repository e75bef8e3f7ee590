"""Vector codes against plain comparisons of all parts with all entries."""

import hashlib

import numpy as np
import pytest

from skyledger.llm import compression

SCHEMA = "vec_id long, embedding array<float>, label int, code string, parts string"


def by_hand(rows, parts=16, entries=64, rounds=2):
    """Code and error by id, and the codebooks."""
    kept = sorted((i, v) for i, v, *_ in rows if v and all(x is not None and np.isfinite(x) for x in v))
    table = np.array([[np.floor(256.0 * float(np.float32(x))) for x in v] for _, v in kept], dtype=np.int64).reshape(len(kept), parts, -1)
    books = table[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        far = ((table.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        code = far.argmin(axis=2)
        if step < rounds:
            for i in range(parts):
                for e in range(books.shape[1]):
                    own = table[code[i] == e, i]
                    if len(own):
                        books[i, e] = own.sum(axis=0) // len(own)
    errors = far.min(axis=2).sum(axis=0)
    return sorted((i, bytes(c.tolist()).hex(), int(e)) for (i, _), c, e in zip(kept, code.T, errors, strict=True)), books


def test_codes_equal_full_comparison(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(compression, "BLOCK", 70)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 64))
    rows = [(i, [float(x) for x in np.round(centres[i % 9] + rng.normal(size=64) * 0.3, 1)], i % 4 or None, "c", "p") for i in range(700)]
    rows += [(1000 + i, rows[5][1], 1, "", "") for i in range(200)]
    rows += [(2000, None, 1, "", ""), (2001, [None] + [0.5] * 63, 1, "", ""), (2002, [float("nan")] + [0.5] * 63, 1, "", ""),
             (2003, [float("inf")] * 64, None, "", ""), (2004, [], 2, "", ""), (2005, [-1000.0] * 64, 2, "", "")]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = compression.vector_codes(spark, str(tmp_path)).collect()
    want, books = by_hand(rows)
    assert sorted((r.vec_id, r.code, r.error) for r in got) == want
    label, lost = {r[0]: r[2] for r in rows}, {}
    for r in got:
        lost[label[r.vec_id]] = lost.get(label[r.vec_id], 0) + r.error
    assert all(r.label_error == lost[label[r.vec_id]] for r in got)
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}


def test_few_odd_and_missing_vectors(spark):
    rows = [(None, [9.0] * 4, 1, "", ""), (1, [1.0, 2.0, 3.0, 4.0], 1, "", ""), (1, [1.0, 2.0, 3.0, 5.0], None, "", ""), (2, [1.0] * 6, 1, "", "")]
    coded, books = compression.compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert sorted((r.vec_id or 0, r.error) for r in coded.collect()) == [(0, 0), (1, 0), (1, 0)] and books.shape == (2, 3, 2)
    assert compression.compress_vectors(spark.createDataFrame([], SCHEMA))[0].count() == 0
    with pytest.raises(ValueError, match="beyond"):
        compression.compress_vectors(spark.createDataFrame([(1, [1e9] * 16, 1, "", "")], SCHEMA))
