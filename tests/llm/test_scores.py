"""Held-out accuracy of the classifiers, and small made-up rows."""

import duckdb
import pytest
from corpus_tables import documents

from shoplake.llm import jobs
from shoplake.llm.quality import score_quality, train_quality_model
from shoplake.llm.toxicity import build_lexicon, folded, score_toxicity, train_toxicity_model


@pytest.mark.parametrize(("job", "label", "least"), [(jobs.quality_scores, "quality", 0.93), (jobs.toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy(spark, sf001, job, label, least):
    got = job(spark, sf001).toPandas()
    labels = duckdb.sql(f"SELECT doc_id, {label} AS label FROM '{sf001}/labels.parquet'").df()
    assert len(got) == duckdb.sql(f"SELECT count(*) FROM '{sf001}/documents.parquet'").fetchall()[0][0]
    assert got.score.between(0, 1).all()
    held = got[got.held_out].merge(labels, on="doc_id")
    assert len(held) > 50
    assert (held.predicted == held.label).mean() >= least


@pytest.mark.parametrize(("train", "score"), [(train_quality_model, score_quality), (train_toxicity_model, score_toxicity)])
def test_odd_rows_and_no_training_rows(spark, train, score):
    docs = documents(spark, [(1, None), (2, ""), (None, "some words"), (4, "x" * 200_000), (4, "x" * 200_000)])
    model = train(spark.createDataFrame([], "text string, label int"))
    scores = score(docs, model).collect()
    assert len(scores) == 5
    assert all(0 <= r.score <= 1 for r in scores)
    assert score(docs.where("doc_id > 9"), model).count() == 0


def test_lexicon_folds_look_alikes_and_learns_exceptions():
    # Made-up texts: "grumbol" is an insult, but not in "royal grumbol".
    toxic = [folded(f"you gruмb0l number{i}") for i in range(20)]
    clean = [folded(f"fine day {i}") for i in range(200)] + [folded("the royal grumbol")] * 3
    lexicon = build_lexicon(toxic + clean, [True] * len(toxic) + [False] * len(clean))
    assert lexicon["grumbol"] > 0
    assert lexicon["royal grumbol"] == -lexicon["grumbol"]


@pytest.mark.parametrize(
    ("toxic", "clean", "entry"),
    [
        ("you {} zog {}", "fine {} zogger day {}", "zog "),
        ("今日は{}悪呆{}と思う", "今日は{}呆{}悪と思う", "悪 呆 "),
    ],
)
def test_short_words_and_text_without_spaces(spark, toxic, clean, entry):
    # Made-up texts: "zog" and "悪呆" are insults, their parts and longer words are not.
    around = [(a, b) for a in "山川空海花鳥風月星雪" for b in "東西南北上下左右前後"]
    rows = [(toxic.format(*x), 1) for x in around[::4]] + [(clean.format(*x), 0) for x in around * 2]
    lexicon = build_lexicon([folded(text) for text, _ in rows], [label == 1 for _, label in rows])
    assert lexicon[entry] > 0
    model = train_toxicity_model(spark.createDataFrame(rows, "text string, label int"))
    docs = documents(spark, [(1, toxic.format("雨", "雲")), (2, clean.format("雨", "雲"))])
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert scores[1] > 0.7 > 0.3 > scores[2]
