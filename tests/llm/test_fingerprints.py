"""Fingerprints against a plain winnowing loop, and their match guarantee."""

import random

import numpy as np
import pytest
from corpus_tables import documents

from shoplake.llm.fingerprints import fingerprints, likeness, rolling_hashes, winnow


def as_bytes(text):
    return np.frombuffer(text.encode(), np.uint8)


def plain_winnow(text, gram, window):
    hashes = [int(rolling_hashes(as_bytes(text)[i : i + gram], gram)[0]) for i in range(len(text) - gram + 1)]
    chosen = []
    for i in range(max(1, len(hashes) - window + 1)):
        part = hashes[i : i + window]
        place = i + max(j for j, h in enumerate(part) if h == min(part))
        if not chosen or chosen[-1][1] != hashes[place]:
            chosen.append((place, hashes[place]))
    return chosen


@pytest.mark.parametrize("letters", ["ab", "abcdefgh "])
def test_matches_a_plain_loop(letters):
    draw = random.Random(1)
    for size in (5, 8, 40, 300):
        text = "".join(draw.choice(letters) for _ in range(size))
        assert [*zip(*map(np.ndarray.tolist, winnow(as_bytes(text), 5, 7)), strict=True)] == plain_winnow(text, 5, 7)


def test_a_hash_depends_on_the_gram_alone():
    hashes = rolling_hashes(as_bytes("abcdefg-xyz-abcdefg"), 7)
    assert hashes[0] == hashes[12] and len(set(hashes.tolist())) == 12


def test_a_shared_run_is_never_missed():
    draw = random.Random(2)
    for _ in range(200):
        shared, *around = ["".join(draw.choice("abcd") for _ in range(n)) for n in (16, 30, 9, 50, 21)]
        a, b = around[0] + shared + around[1], around[2] + shared + around[3]
        assert np.intersect1d(winnow(as_bytes(a), 8, 9)[1], winnow(as_bytes(b), 8, 9)[1]).size


def test_likeness_of_the_tables(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("doc_id", "text", "concat(text, text) AS twice")
    got = fingerprints(docs, others=["text", "twice"]).toPandas()
    assert len(got) == docs.count() and (got.text_likeness == 1).all() and (got.text_fingerprint == got.fingerprint).all()
    assert got.twice_likeness.median() > 0.9


def test_odd_rows(spark):
    same = "z" * 3_000_000
    rows = [(1, None), (1, ""), (None, "a"), (3, "a"), (4, same), (4, same), (5, "é" * 30)]
    got = fingerprints(documents(spark, rows).selectExpr("*", "'x' AS fingerprint", "'a' AS other"), others=["other"])
    by_id = {}
    for r in got.collect():
        by_id.setdefault(r.doc_id, []).append((r.fingerprint, r.other_likeness))
    assert by_id[1] == [("", 0.0), ("", 0.0)] and by_id[None] == by_id[3] and by_id[3][0][1] == 1
    assert by_id[4][0] == by_id[4][1] and len(by_id[4][0][0]) == 16
    assert fingerprints(documents(spark, rows).where("doc_id > 9")).count() == 0
    assert likeness(np.zeros(0), np.zeros(0)) == 1
