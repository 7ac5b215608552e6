"""Near duplicates, repeated passages and close vectors against brute force. All rows are made up."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import passages, similar_vectors, simhash
from reelhouse.llm.suffix_array import suffix_array


def roots(count, linked):
    root = list(range(count))
    for _ in range(count):
        new = [min([root[i], *(root[j] for j in range(count) if linked(i, j))]) for i in range(count)]
        if new == root:
            return root
        root = new


def test_close_fingerprints_are_all_found(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(300)}
    for x in list(values)[:200]:
        y = x
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            y ^= 1 << bit
        values.add(y)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "bits long")
    for most in (2, 4, 7):
        found = {(r["a"], r["b"]) for r in simhash.close_pairs(frame, most).collect()}
        expected = {
            (a, b) for a in signed for b in signed if 0 < ((a ^ b) & (1 << 64) - 1).bit_count() <= most
        }
        assert found == expected


def test_near_duplicates_with_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    texts = [long, long + " end", None, "", "  ", "one two", "ONE two", "other words here now then", long]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, long, "x"), (None, "one two", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    bits = [simhash.fingerprint((t or "").encode(), 4) for t in texts]
    expected = roots(len(texts), lambda i, j: ((bits[i] ^ bits[j]) & (1 << 64) - 1).bit_count() <= 4)
    assert all(r["group"] == expected[r["doc_id"]] for r in found if r["doc_id"] is not None)
    assert [r["group"] for r in found if r["doc_id"] is None] == [5]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("length", "letters"), [(300, 1), (500, 2), (3000, 4), (5000, 200)])
def test_suffix_array_is_sorted(length, letters):
    text = np.random.default_rng(length).integers(0, letters, length).astype(np.uint8)
    order, raw = suffix_array(text, 40), text.tobytes()
    assert sorted(order) == list(range(length))
    assert all(raw[a : a + 40] <= raw[b : b + 40] for a, b in zip(order, order[1:], strict=False))


def cut(rows, length):
    """Each document without bytes in a string that starts earlier, position by position."""
    seen, out = set(), {}
    for doc, text in sorted({(d, t or "") for d, t in rows}):
        raw = text.encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - length + 1):
            if raw[at : at + length] in seen:
                gone[at : at + length] = True
            seen.add(raw[at : at + length])
        kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        out[doc] = (len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("crowded", [2, 4000])
def test_repeated_passages_go_byte_for_byte(spark, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    rng = random.Random(5)

    def words(n):
        return " ".join("".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6))) for _ in range(n))

    shared, line = [words(rng.randint(5, 60)) for _ in range(8)], words(10)
    rows = []
    for i in range(150):
        text = words(rng.randint(0, 40)) + rng.choice(shared)[rng.randint(0, 9) :] + words(2)
        rows.append((i * 7 % 151, text + line + words(3) if i % 3 else text))
    odd = [None, "", "ab" * 400, "ab" * 500, "x" * 300, rows[3][1]]
    rows += [(1000 + i, t) for i, t in enumerate(odd)] + [rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("doc", F.lit("clash"))
    found = passages.without_repeats(docs.repartition(4), 40).withColumn("sha", F.sha2("kept", 256))
    expected = cut(rows, 40)
    result = found.select("doc_id", "n_bytes", "n_removed", "n_spans", "sha").collect()
    assert len(result) == len(rows)
    assert all(tuple(r[1:]) == expected[r["doc_id"]] for r in result)
    assert passages.without_repeats(docs.limit(0)).count() == 0


def test_close_vectors_link(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "BLOCK", 7)  # makes large buckets split
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    near = base[0] + rng.normal(scale=0.05, size=(30, 16))
    vectors = [*base, *near, base[3], 2 * base[3]]
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    close = unit @ unit.T >= 0.9
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15]]
    rows = [(i, list(map(float, v))) for i, v in enumerate(vectors)]
    rows += [(100 + i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component"]) for r in similar_vectors.linked_vectors(frame).collect()}
    root = roots(len(vectors), lambda i, j: close[i, j])
    assert [found[i] for i in range(len(vectors))] == [(int(close[i].sum()) - 1, root[i]) for i in range(len(vectors))]
    assert [found[100 + i] for i in range(len(odd))] == [(0, 100 + i) for i in range(len(odd))]
    assert similar_vectors.linked_vectors(frame.limit(0)).count() == 0
