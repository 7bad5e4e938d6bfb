"""Toxicity categories predicted by a chain of linear classifiers.

The categories are predicted one after the other; each model sees the text's
features and the probabilities of the categories before it.  For training,
those probabilities are predicted out of fold, so that a later model meets
inputs as uncertain as those it will meet on new texts.

A text's features are how often words with a certain beginning occur in it,
relative to its length.  The beginnings are those that tell toxic labelled
texts from others best.  Training takes at most ``TRAINING_ROWS`` labelled
texts, chosen by a hash of their ids; every text is scored whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.memory import releasing
from deskpulse.llm.linear import fit_logistic, predict

#: Labelled texts used for training, at most.
TRAINING_ROWS = 12_000
FEATURES = 400
FOLDS = 3
#: Lengths of the word beginnings that can be features; whole words of up to the last length are among them.
BEGINNINGS = range(4, 10)
#: A beginning needs this many labelled texts to become a feature.
LEAST_TEXTS = 5
#: A feature has its full value where this share of the words has the beginning.
FULL_SHARE = 0.01
#: The score that decides lies between these, and above that of a text without features.
THRESHOLDS = (0.2, 0.8)
#: Words whose features a worker remembers.
REMEMBERED = 200_000
#: Texts whose words or features a worker holds at once.
ROWS_TOGETHER = 500

_WORD = re.compile(r"\w+")

#: Words that mark the finer categories among texts labelled as toxic.
CATEGORY_WORDS: Mapping[str, Sequence[str]] = {
    "insult": ("clown", "idiot", "loser", "moron", "stupid"),
    "contempt": ("disgusting", "pathetic", "scum", "trash", "worthless"),
}


class _WordFeatures(dict):
    """Maps a word to the numbers of its features, and remembers it."""

    def __init__(self, features: Sequence[str]) -> None:
        super().__init__()
        self.numbers = {f: i for i, f in enumerate(features)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = tuple(self.numbers[word[:n]] for n in BEGINNINGS if n <= len(word) and word[:n] in self.numbers)
        self[word] = found
        return found

    def vector(self, text: str | None) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        words = _WORD.findall((text or "").lower())
        x = np.zeros(len(self.numbers), np.float32)
        for feature, n in Counter(chain.from_iterable(map(self.__getitem__, words))).items():
            x[feature] = min(1.0, n / (len(words) * FULL_SHARE))
        return x


@dataclass(frozen=True)
class ToxicityChain:
    """Features, and for each category in order its coefficients; the last one decides from ``threshold`` on."""

    features: tuple[str, ...]
    categories: tuple[str, ...]
    weights: tuple[np.ndarray, ...]
    threshold: float

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """One column per category."""
        for weights in self.weights:
            x = np.hstack((x, predict(weights, x)[:, None]))
        return x[:, len(self.features):]


def fit_chain(features: Sequence[str], categories: Sequence[str], x: np.ndarray, y: np.ndarray) -> ToxicityChain:
    """Fit the chain on feature rows ``x`` and one 0/1 column of ``y`` per category."""
    fold, weights = np.arange(len(x)) % FOLDS, []
    for labels in y.T:
        unseen = np.zeros(len(x), np.float32)
        for k in range(FOLDS):
            if (fold == k).any() and (fold != k).any():
                unseen[fold == k] = predict(fit_logistic(x[fold != k], labels[fold != k]), x[fold == k])
        weights.append(fit_logistic(x, labels))
        x = np.hstack((x, unseen[:, None]))
    model = ToxicityChain(tuple(features), tuple(categories), tuple(weights), 0.0)
    plain = model.probabilities(np.zeros((1, len(features)), np.float32))[0, -1]
    return replace(model, threshold=max(_best_threshold(x[:, -1], y[:, -1]), float(plain) + 1e-6))


def _best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The score from which on texts are called toxic with the best F1, within ``THRESHOLDS``."""
    order = np.argsort(-scores, kind="stable")
    scores, hits = scores[order], np.cumsum(labels[order])
    quality = 2 * hits / (np.arange(1, len(scores) + 1) + max(hits[-1], 1))
    quality[:-1][scores[:-1] == scores[1:]] = 0  # equal scores can't be told apart
    best = int(np.argmax(quality))
    return float(np.clip(scores[best:best + 2].mean(), *THRESHOLDS))


@releasing
def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter(), Counter()
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS_TOGETHER):
            for text, label in zip(*(c.to_pylist() for c in whole.slice(at, ROWS_TOGETHER).columns)):
                words = set(_WORD.findall((text or "").lower()))
                counts[label].update({w[:n] for w in words for n in BEGINNINGS if n <= len(w)})
    for label, found in enumerate(counts):
        yield pa.RecordBatch.from_pydict({"feature": list(found), "label": [label] * len(found), "texts": list(found.values())},
                                         pa.schema({"feature": pa.string(), "label": pa.int32(), "texts": pa.int64()}))


def train_chain(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "toxic", category_words: Mapping[str, Sequence[str]] = CATEGORY_WORDS) -> ToxicityChain | None:
    """Fit the chain on labelled documents; None where the labels don't hold both kinds.

    ``labels`` marks documents as toxic (1) or not (0); a NULL label is none.  A
    toxic text also belongs to each finer category of which it has a word.
    """
    marked = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1)")
    share = TRAINING_ROWS / max(marked.count(), 1)
    chosen = marked.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(0.97 * share * (1 << 20))).dropDuplicates(["id"])
    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .join(F.broadcast(chosen.limit(TRAINING_ROWS)), "id"))

    counted = (rows.select("text", "label").mapInArrow(_feature_counts, "feature string, label int, texts long")
               .groupBy("feature").agg(F.sum(F.expr("if(label = 1, texts, 0)")).alias("toxic"),
                                       F.sum(F.expr("if(label = 0, texts, 0)")).alias("clean")))
    kinds = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(kinds) < 2:
        return None
    apart = F.abs(F.col("toxic") / kinds[1] - F.col("clean") / kinds[0]) / F.sqrt(F.col("toxic") + F.col("clean"))
    features = [r["feature"] for r in counted.where(F.col("toxic") + F.col("clean") >= LEAST_TEXTS)
                .orderBy(apart.desc(), "feature").limit(FEATURES).collect()]
    categories = [*category_words, label_column]

    @releasing
    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordFeatures(features)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            words = [set(_WORD.findall(t.lower())) if label else set() for t, label in zip(texts, batch["label"])]
            yield pd.DataFrame({"id": batch["id"], "x": [known.vector(t).tobytes() for t in texts],
                                "y": [[int(not w.isdisjoint(c)) for c in category_words.values()] + [int(label)]
                                      for w, label in zip(words, batch["label"])]})

    sample = rows.mapInPandas(vectors, "id long, x binary, y array<int>").toPandas().sort_values(["id", "x"])
    x = np.frombuffer(b"".join(sample["x"]), np.float32).reshape(len(sample), len(features))
    return fit_chain(features, categories, x, np.array(sample["y"].tolist(), np.float32))


def score_texts(docs: DataFrame, model: ToxicityChain | None, text_column: str = "text", prefix: str = "p_",
                verdict: str = "is_toxic") -> DataFrame:
    """``docs`` with a probability per category and the boolean verdict; columns of these names are replaced.

    NULL and empty texts have no features and so the lowest common score.
    Without a model nothing is toxic and there are no probabilities.
    """
    if model is None:
        return docs.withColumn(verdict, F.lit(False))

    @F.pandas_udf("array<double>")
    @releasing
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _WordFeatures(model.features)
        for texts in parts:
            found = []
            for at in range(0, len(texts), ROWS_TOGETHER):
                x = np.array([known.vector(t) for t in texts[at:at + ROWS_TOGETHER]], np.float32).reshape(-1, len(model.features))
                found += list(model.probabilities(x).astype(np.float64))
            yield pd.Series(found, dtype=object)

    scores: Column = F.col("__scores")
    scored = docs.withColumn("__scores", score(F.col(text_column).cast("string")))
    named = {f"{prefix}{c}": scores[i] for i, c in enumerate(model.categories)}
    return scored.withColumns(named | {verdict: scores[len(model.categories) - 1] >= model.threshold}).drop("__scores")
