"""Spelling variants: rare words one edit away from a much more common one.

Two words one edit apart are found by asymmetric chunks.  The longer word (or,
of two equally long ones, the first) contributes two disjoint chunks, its
halves.  The other contributes positional grams of the same lengths.  One edit
leaves a half intact, so one chunk equals a gram that starts at the same place
or one place earlier.  What is left of both words differs by that one edit too,
so it is halved and matched in the same way; a common beginning or ending thus
never brings all its words together.  Words that match are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.scratch import Scratch


def letter_runs(docs: DataFrame, least_letters: int = 6) -> DataFrame:
    """``doc_id, word`` for every run of at least ``least_letters`` Latin letters
    (up to U+00FF), with A-Z in lower case.  A null text has none."""
    runs = F.regexp_extract_all("text", F.lit(r"[A-Za-z\x{C0}-\x{FF}]{%d,}" % least_letters), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", ascii_uppercase, ascii_lowercase)
    )


def _halves(start: Column, length: Column, shift: int) -> Iterator[tuple[Column, Column, Column, Column]]:
    """Start and length of an intact half and of the rest, for both halves.

    ``length`` is that of the longer word's part.  In a word shorter by
    ``shift``, what follows the edit starts and ends that much earlier.
    """
    half = F.floor(length / 2).cast("int")
    yield start, half, start + half, length - half
    yield start + half - shift, length - half, start, half


def _keys(word: Column, shift: int) -> Column:
    """Hashes of the parts that the word shares with one ``shift`` letters longer."""
    length = F.char_length(word) + shift
    keys = []
    for i, (start, size, rest, left) in enumerate(_halves(F.lit(1), length, shift)):
        for j, (inner, inner_size, _, _) in enumerate(_halves(rest, left, shift)):
            keys.append(F.xxhash64(length, F.lit(2 * i + j), word.substr(start, size), word.substr(inner, inner_size)))
    return F.array(*keys)


def _one_edit(longer: Column, other: Column) -> Column:
    """Whether two different words, of which ``other`` has as many letters or one
    fewer, agree in everything after the first difference."""
    differs = F.zip_with(F.split(longer, ""), F.split(other, ""), lambda x, y: ~x.eqNullSafe(y))
    after = F.array_position(differs, F.lit(True)).cast("int") + 1
    size = F.char_length(longer)
    return longer.substr(after, size) == other.substr(after - size + F.char_length(other), size)


def near_words(words: DataFrame) -> DataFrame:
    """``a, a_n, b, b_n`` for every pair of ``words`` (``word, n``, distinct)
    that differ by one inserted, deleted or replaced letter; each pair once."""
    word = F.col("word")
    chunks = words.select(word.alias("a"), F.col("n").alias("a_n"), F.explode(_keys(word, 0)).alias("key"))
    grams = words.select(
        word.alias("b"), F.col("n").alias("b_n"), F.explode(F.concat(_keys(word, 0), _keys(word, 1))).alias("key")
    )
    once = (F.char_length("a") > F.char_length("b")) | (F.col("a") < F.col("b"))
    near = (chunks["key"] == grams["key"]) & once & _one_edit(F.col("a"), F.col("b"))
    return chunks.join(grams, near).select("a", "a_n", "b", "b_n").distinct()


def spelling_variants(words: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the spellings of a table with one row per occurrence of a ``word``.

    Words with at least ``least_letters`` letters and ``least_count``
    occurrences take part.  A word's ``form`` is the most common word one edit
    away (the first in code-point order if several are), provided it is at least
    ``ratio`` times as common; else null.  ``root`` is the end of the chain of
    forms, the word itself if it has none.  Also returns ``n`` (occurrences),
    ``n_near`` (words one edit away) and ``form_n``.

    Null words are ignored; an empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or chains of forms might not end")
    scratch = Scratch(words.sparkSession, "spelling-variants")
    counted = scratch.store(
        "words",
        words.where(F.char_length("word") >= least_letters)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_count),
    )
    pairs = scratch.store("pairs", near_words(counted))
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("n"), "b").alias("near")).unionByName(
        pairs.select(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("n"), F.col("a").alias("b")).alias("near"))
    )
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("near"))
    formed = F.coalesce(-F.col("near.n") >= ratio * F.col("n"), F.lit(False))
    described = scratch.store(
        "described",
        counted.join(best, "word", "left").select(
            "word",
            F.when(formed, F.col("near.b")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(formed, -F.col("near.n")).alias("form_n"),
        ),
    )
    roots = _roots(scratch, described.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return described.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(scratch: Scratch, links: DataFrame) -> DataFrame:
    """Follow every link to its end; each round doubles the steps taken."""
    links, turn = scratch.store("roots-0", links), 0
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        turn += 1
        moved = scratch.store(f"roots-{turn}", links.join(onward, "root", "left"))
        links = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next IS NOT NULL").isEmpty():
            return links
