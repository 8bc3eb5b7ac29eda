"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest
from corpus_tables import documents

from shoplake.llm.spelling_variants import letter_runs, spelling_variants


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def brute_force(words, least_count=5, ratio=5):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 6 and n >= least_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def occurrences(spark, words):
    return spark.createDataFrame([(w,) for w in words], "word string").repartition(3)


@pytest.mark.parametrize("letters", ["ab", "abcé"])
def test_matches_brute_force_on_dense_words(spark, letters):
    # Made-up words over few letters, so that most have many neighbours.
    draw = random.Random(len(letters))
    words = []
    for _ in range(250):
        word = "".join(draw.choice(letters) for _ in range(draw.randrange(5, 12)))
        words += [word] * draw.choice([1, 5, 6, 30, 200])
    assert found(spelling_variants(occurrences(spark, words))) == brute_force(words)


def test_matches_brute_force_on_the_tables(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    words = []
    for row in docs.collect():
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", row.text or ""):
            words.append("".join(c.lower() if c.isascii() else c for c in run))
    assert found(spelling_variants(letter_runs(docs), ratio=2)) == brute_force(words, ratio=2)


def test_a_chain_of_forms_ends_at_the_commonest(spark):
    chain = ["colour", "colours", "coloursa", "coloursab", "coloursabc"]
    words = [w for i, w in enumerate(chain) for _ in range(2 * 3**i)]
    got = {r.word: r.root for r in spelling_variants(occurrences(spark, words), least_count=2, ratio=3).collect()}
    assert got == dict.fromkeys(chain, chain[-1])


def test_odd_rows(spark):
    long = "x" * 200_000
    docs = documents(spark, [(1, None), (2, ""), (None, "Wörter,WÖRTER!short"), (4, f"{long} {long}y")] * 5)
    got = {(r.word[:9], len(r.word), r.n, r.n_near) for r in spelling_variants(letter_runs(docs)).collect()}
    assert got == {("wörter", 6, 5, 1), ("wÖrter", 6, 5, 1), ("x" * 9, 200_000, 5, 1), ("x" * 9, 200_001, 5, 1)}
    assert spelling_variants(occurrences(spark, [None, None])).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(occurrences(spark, []), ratio=1)
