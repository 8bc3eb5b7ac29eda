"""Benchmark passages and licences in texts."""

import random

from corpus_tables import documents

from shoplake.llm import jobs
from shoplake.llm.decontamination import best_distance, contaminated, without_contaminated
from shoplake.llm.licences import licences


def table_distance(pattern, text):
    """Least edit distance of the pattern to any part of the text."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != t)))
        row = new
    return min(row)


def test_distance_matches_the_full_table():
    draw = random.Random(3)
    for _ in range(300):
        pattern, text = ("".join(draw.choices("abc", k=draw.randint(1, n))) for n in (12, 30))
        masks = {c: sum(1 << i for i, p in enumerate(pattern) if p == c) for c in "abc"}
        assert best_distance(masks, len(pattern), text) == table_distance(pattern, text)


def test_edited_passages_are_found(spark):
    # Made-up passage and texts.
    item = "seven brown foxes walked over the frozen river before the sun had come up again"
    edited = item.replace("brown", "browm").replace("river", "rver").replace("again", "agaiin")
    texts = [item.upper(), f"x {edited} y", "q " * 50_000 + item.replace(" ", "\n "), item[:40], None, "", item.replace("o", "u")]
    docs = documents(spark, [*enumerate(texts), (None, item), (0, item)])
    benchmark = spark.createDataFrame([(7, item), (8, ""), (9, None)], "item_id long, text string")
    found = sorted((tuple(r) for r in contaminated(docs, benchmark).collect()), key=str)
    assert found == sorted([(0, 7, 0), (0, 7, 0), (1, 7, 3), (2, 7, 0), (None, 7, 0)], key=str)
    assert sorted(r.doc_id for r in without_contaminated(docs, benchmark).collect()) == [3, 4, 5, 6]
    assert contaminated(docs, benchmark.where("item_id > 9")).count() == 0
    assert contaminated(docs.where("doc_id > 99"), benchmark).count() == 0


def test_short_passages_do_not_match_inside_words(spark):
    # Made-up texts and passages; Chinese has no spaces between words.
    texts = ["The party of 1234 starts", "art", "State of the\nART.", "Ärt art's", "no 12 or 34", "我喜欢红茶和绿茶"]
    benchmark = spark.createDataFrame([(1, "Art"), (2, "12"), (3, "红茶"), (4, "the art")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(documents(spark, [*enumerate(texts)]), benchmark).collect()}
    assert found == {(1, 1), (2, 1), (2, 4), (3, 1), (4, 2), (5, 3)}
    assert [r.doc_id for r in without_contaminated(documents(spark, [*enumerate(texts)]), benchmark).collect()] == [0]


def test_whole_passages_of_the_tables(spark, sf001):
    plain = lambda t: " ".join(t.lower().split())
    docs = [(r.doc_id, plain(r.text)) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    items = [(r.item_id, plain(r.text)) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    want = {(d, i) for d, text in docs for i, item in items if item in text}
    got = jobs.benchmark_leaks(spark, sf001).collect()
    assert want
    assert {(r.doc_id, r.item_id) for r in got if r.distance == 0} == want


def test_licences(spark):
    bsd = (
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that "
        "the following conditions are met:\n1. Redistributions of source code must retain the above copyright notice.\n"
        "2. Redistributions in binary form must reproduce the above copyright notice.\n"
    )
    texts = {
        1: "Some text\nReleased under the MIT License.",
        2: bsd,
        3: bsd + "3. Neither the name of the copyright holder nor the names of its contributors may be used.",
        4: "This work is licensed under the GNU General Public License, version 3. Licensed under CC BY-NC 4.0.",
        5: "# SPDX-License-Identifier: Apache-2.0\nimport x",
        6: "Her driving license was new.",
        7: None,
        8: "",
    }
    got = {r.doc_id: r.licences for r in licences(documents(spark, texts.items())).collect()}
    assert got == {
        1: ["MIT"],
        2: ["BSD-2-Clause"],
        3: ["BSD-3-Clause"],
        4: ["GPL-3.0", "CC-BY-NC-4.0"],
        5: ["Apache-2.0"],
        6: [],
        7: [],
        8: [],
    }


def test_licence_lines_of_the_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    lines = {"Released under the MIT License.": "MIT", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under the Apache License, Version 2.0.": "Apache-2.0"}
    got = {r.doc_id: r.licences for r in jobs.document_licences(spark, sf001).collect()}
    for r in docs.collect():
        for line, name in lines.items():
            assert (line in r.text) == (name in got[r.doc_id])
