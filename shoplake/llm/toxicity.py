"""Toxic language from a weighted lexicon.

The lexicon holds what occurs more often in toxic texts, with the logarithm of
that ratio as weight: word beginnings, whole short words, and runs of characters
in scripts that do not set words apart.  It also holds exception phrases in which
such a word is harmless, which take the weight back.  All are matched in one pass by
an Aho-Corasick automaton over the text with look-alike letters and digits
folded to plain letters.  The weighted hits, also in proportion to the text's
length, give a probability.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Cyrillic and Greek letters, and digits, that pass for Latin letters.
LOOK_ALIKES = dict(zip("авеікмнорстухѕјԁɡαβεικνορτυχ01345789", "abeikmhopctyxsjdgabeikvoptuxoieastbg", strict=True))
STEM = range(4, 13)
#: Characters in a run; a longer word is found by its parts.
RUN = range(2, 13)
# Thai, Lao, Burmese, Khmer, Japanese and Chinese have no spaces between words; Korean words have few, full letters.
_UNSPACED = (
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uac00-\ud7a3\uf900-\ufaff"
    "\uff66-\uff9f\U00020000-\U0003ffff]"
)
#: How surprising a word beginning's share of toxic texts must be (likelihood ratio).
EVIDENCE = 20.0
LEAST_TEXTS = 3
EXCEPTION_TEXTS = 3


class _Folding(dict):
    """Maps letters to folded letters and everything else to a space.  Letters
    of scripts without spaces become words of their own."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        letter = f" {char} " if re.match(_UNSPACED, char) else char
        self[code] = LOOK_ALIKES.get(char, letter if char.isalpha() else " ")
        return self[code]


_FOLDING = _Folding()


def folded(text: str | None) -> str:
    """The text in lower case with look-alikes folded, each word between spaces."""
    return f" {' '.join((text or '').lower().translate(_FOLDING).split())} "


def _likelihood_ratio(a: int, b: int, toxic: int, clean: int) -> float:
    share = (a + b) / (toxic + clean)
    parts = ((a, toxic * share), (b, clean * share), (toxic - a, toxic * (1 - share)), (clean - b, clean * (1 - share)))
    return 2 * sum(n * math.log(n / e) for n, e in parts if n and e)


def _runs(text: str, length: int) -> Iterator[str]:
    """All runs of ``length`` characters in the parts of a text without spaces."""
    for part in re.findall(f"(?:(?<= ){_UNSPACED} )+", text):
        for i in range(0, len(part) - 2 * length + 1, 2):
            yield part[i : i + 2 * length]


def _frequent_runs(texts: list[str]) -> dict[int, set[str]]:
    """By length, the runs that several texts hold.  A run is only counted if
    both runs that are shorter by one are frequent."""
    texts = [text for text in texts if re.search(_UNSPACED, text)]
    found: dict[int, set[str]] = {}
    for length in RUN:
        counts: Counter = Counter()
        shorter = found.get(length - 1)
        for text in texts:
            counts.update({x for x in _runs(text, length) if shorter is None or (x[:-2] in shorter and x[2:] in shorter)})
        frequent = {x for x, n in counts.items() if n >= LEAST_TEXTS}
        if not frequent:
            break
        found[length] = frequent
    return found


def _entry_at(words: list[str], i: int, lexicon: dict[str, float], lengths: list[int]) -> str | None:
    """The entry of the lexicon that begins with a word of a text."""
    if len(words[i]) >= STEM[0]:
        return next((words[i][:n] for n in STEM if words[i][:n] in lexicon), None)
    return next((x for n in lengths if (x := " ".join(words[i : i + n]) + " ") in lexicon), None)


def build_lexicon(texts: list[str], toxic: list[bool]) -> dict[str, float]:
    """Weights of word beginnings, of whole short words and runs of characters
    (these end with a space) and, below 0, of exception phrases."""
    runs = _frequent_runs([text for text, kind in zip(texts, toxic, strict=True) if kind])
    seen, used, total = (Counter(), Counter()), (Counter(), Counter()), [1, 1]
    for text, kind in zip(texts, toxic, strict=True):
        words = Counter(text.split())
        stems: Counter = Counter()
        for word, n in words.items():
            if len(word) < STEM[0]:
                stems[f"{word} "] += n
            for length in STEM:
                if length > len(word):
                    break
                stems[word[:length]] += n
        for length, frequent in runs.items():
            stems.update(x for x in _runs(text, length) if x in frequent)
        seen[kind].update(stems.keys())
        used[kind].update(stems)
        total[kind] += sum(words.values())
    n_toxic, n_clean = sum(toxic), len(toxic) - sum(toxic)
    ranked = []
    for stem, a in seen[True].items():
        b = seen[False][stem]
        if a >= LEAST_TEXTS and a * n_clean > b * n_toxic:
            evidence = _likelihood_ratio(a, b, n_toxic, n_clean)
            if evidence >= EVIDENCE:
                ranked.append((-round(evidence, 6), -len(stem), stem))
    lexicon: dict[str, float] = {}
    for _, _, stem in sorted(ranked):
        if not any(f" {x}" in f" {stem}" or f" {stem}" in f" {x}" for x in lexicon):
            rates = [(used[kind][stem] + 0.5) / total[kind] for kind in (False, True)]
            if rates[1] > rates[0]:
                lexicon[stem] = math.log(rates[1] / rates[0])
    phrases = (Counter(), Counter())
    lengths = sorted({x.count(" ") for x in lexicon} - {0})
    for text, kind in zip(texts, toxic, strict=True):
        words = text.split()
        near = set()
        for i in range(1, len(words)):
            stem = _entry_at(words, i, lexicon, lengths)
            if stem:
                near.add((words[i - 1], stem))
        phrases[kind].update(near)
    exceptions = {
        f"{before} {stem}": -lexicon[stem]
        for (before, stem), b in phrases[False].items()
        if b >= EXCEPTION_TEXTS and b * n_toxic > phrases[True][before, stem] * n_clean
    }
    return lexicon | exceptions


class Matcher:
    def __init__(self, lexicon: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for phrase, weight in lexicon.items():
            self.automaton.add_word(f" {phrase}", weight)
        self.automaton.make_automaton()

    def features(self, text: str) -> tuple[float, float, float]:
        """Weighted hits, the same per word, and the length, from folded text."""
        hits = max(0.0, sum(w for _, w in self.automaton.iter(text))) if len(self.automaton) else 0.0
        words = len(text.split())
        return math.log1p(hits), math.log1p(100 * hits / (words + 20)), math.log1p(words) / 10


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small penalty."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return w


def train_toxicity_model(sample: DataFrame) -> str:
    """Fit lexicon and weights to ``text, label`` rows.

    One task reads the sample, so its size must be bounded by the caller.
    Without any row the lexicon is empty and every text scores 0.5.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for batch in batches:
            texts += [folded(t.as_py()) for t in batch.column(0)]
            toxic += [bool(y) for y in batch.column(1).to_pylist()]
        lexicon = build_lexicon(texts, toxic)
        x = np.array([Matcher(lexicon).features("")] if not texts else [*map(Matcher(lexicon).features, texts)])
        weights = _fit(x, np.array(toxic or [0.5], float))
        yield pa.RecordBatch.from_pydict({"model": [json.dumps({"lexicon": lexicon, "weights": weights.tolist()})]})

    ordered = sample.repartition(1).sortWithinPartitions("label", "text")
    row = ordered.mapInArrow(train, "model string").head()
    return row.model if row else next(train(iter(())))["model"][0].as_py()


def score_toxicity(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, score`` of every row: the probability that the text is toxic,
    from 0 to 1.  Null and empty texts score as texts without a hit."""
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = json.loads(model)
        matcher, weights = Matcher(parts["lexicon"]), np.array(parts["weights"])
        for batch in batches:
            x = np.array([matcher.features(folded(t.as_py())) for t in batch.column(1)]).reshape(-1, 3)
            raw = x @ weights[:-1] + weights[-1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-raw)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, schema)
