"""String removal against a brute-force search, and the suffix order."""

import hashlib
import random

import numpy as np
import pytest
from corpus_tables import documents

from shoplake.llm import jobs, substring_dedup
from shoplake.llm.substring_dedup import without_repeated_strings
from shoplake.llm.suffix_order import aligned, sorted_columns


def brute_force(rows, width=100):
    seen, out = set(), []
    for i, text in sorted(rows):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for a in range(len(raw) - width + 1):
            window = hashlib.blake2b(raw[a : a + width], digest_size=12).digest()
            if window in seen:
                gone[a : a + width] = b"\1" * width
            seen.add(window)
        kept = bytes(c for c, g in zip(raw, gone, strict=True) if not g)
        spans = sum(1 for a, g in enumerate(gone) if g and not (a and gone[a - 1]))
        out.append((i, len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_suffixes_are_sorted_with_their_common_prefixes():
    draw = random.Random(6)
    for _ in range(60):
        strings = ["".join(draw.choices("abc", k=draw.randint(1, 12))).encode() for _ in range(draw.randint(1, 9))]
        table, starts = aligned(strings, np.array([draw.randrange(len(s)) for s in strings]))
        columns = 0
        for column, string, common in sorted_columns(table):
            columns += 1
            inside = [0 <= column - a < len(s) for a, s in zip(starts, strings, strict=True)]
            found = [strings[s][column - starts[s] :] if inside[s] else b"" for s in string]
            assert sorted(string) == list(range(len(strings)))
            assert found == sorted(found)
            for a, b, n in zip(found, found[1:], common[1:], strict=False):
                assert n == next((i for i in range(min(len(a), len(b))) if a[i] != b[i]), min(len(a), len(b)))
        assert columns == len(table)


def test_matches_brute_force_on_the_tables(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = sorted(tuple(r) for r in jobs.repeated_string_removal(spark, sf001).collect())
    assert got == brute_force(rows)


@pytest.mark.parametrize("together", [1, 3000])
def test_made_up_rows(spark, monkeypatch, together):
    monkeypatch.setattr(substring_dedup, "TOGETHER", together)
    draw = random.Random(8)
    rows = [(i, "".join(draw.choices("ab", k=draw.choice([0, 5, 9, 40])))) for i in range(60)]
    rows += [(100, None), (101, "é" * 3000), (102, "xé" * 30), (103, "é" * 20)]
    got = without_repeated_strings(documents(spark, rows), width=9).collect()
    found = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got)
    assert found == brute_force(rows, 9)
    assert without_repeated_strings(documents(spark, rows).where("doc_id > 999")).count() == 0
