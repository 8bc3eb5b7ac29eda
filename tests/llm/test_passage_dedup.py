"""Passage removal against a brute-force search."""

import hashlib
import random

from corpus_tables import documents

from shoplake.llm import jobs
from shoplake.llm.passage_dedup import without_repeated_passages


def brute_force(rows, length=13):
    first, out = {}, []
    split = [(i, [w for w in (t or "").replace("\t", " ").replace("\n", " ").replace("\x0b", " ").replace("\x0c", " ").replace("\r", " ").split(" ") if w]) for i, t in rows]
    for i, words in split:
        for a in range(len(words) - length + 1):
            key = tuple(words[a : a + length])
            first[key] = min(first.get(key, i), i)
    for i, words in split:
        gone = set()
        for a in range(len(words) - length + 1):
            if first[tuple(words[a : a + length])] < i:
                gone.update(range(a, a + length))
        kept = " ".join(w for a, w in enumerate(words) if a not in gone)
        out.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def test_matches_brute_force_on_the_tables(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = sorted(tuple(r) for r in jobs.repeated_passage_removal(spark, sf001).collect())
    assert got == brute_force(rows)


def test_made_up_rows(spark):
    draw = random.Random(8)
    rows = [(i % 40, " ".join(draw.choice("ab") for _ in range(draw.choice([0, 5, 13, 14, 30])))) for i in range(80)]
    rows += [(50, None), (51, "z " * 100_000), (52, "z " * 20)]
    got = without_repeated_passages(documents(spark, rows)).collect()
    found = sorted((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest()) for r in got)
    assert found == brute_force(rows)
    assert without_repeated_passages(documents(spark, rows).where("doc_id > 99")).count() == 0
    alone = documents(spark, [(None, "z " * 20), (1, "z " * 20)])
    assert {(r.doc_id, r.n_removed) for r in without_repeated_passages(alone).collect()} == {(None, 20), (1, 0)}
