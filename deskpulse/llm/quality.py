"""Quality score of texts from a generalised additive model with pairwise interactions.

The score is the sum of one lookup table per feature and one per chosen pair of
features.  Training visits the features in turn, again and again; each visit
fits a shallow tree to what is still unexplained and adds a small part of it to
that feature's table.  Then the pairs that explain most of the rest get tables
in the same way.  Scoring puts each feature value into its bin and adds up the
tables' entries, for all texts of a batch at once.

Features are measured on whole texts.  Training takes at most ``TRAINING_ROWS``
labelled texts, chosen by a hash of their ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.linear import sigmoid

#: Labelled texts used for training, at most.
TRAINING_ROWS = 20_000
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 150, 50, 8
#: Part of each tree that is added to a table, the weight that holds leaves near 0, and the least gain of a split.
RATE, RESTRAINT, LEAST_GAIN = 0.1, 5.0, 1.0

FEATURES = ("words", "word_length", "distinct_words", "repeats", "repeat_share", "capitals", "capital_share", "symbols", "symbol_share",
            "bars", "bar_share", "shouts", "shout_share", "digit_share", "stop_share", "lines", "distinct_lines")


def text_features(text: str | None) -> tuple[float, ...]:
    """The values of ``FEATURES``; all 0 for NULL and texts without words."""
    text = text or ""
    words = text.split()
    n = len(words)
    if not n:
        return (0.0,) * len(FEATURES)
    repeats, capitals = sum(map(eq, words, words[1:])), sum(map(str.isupper, words))
    symbols, bars, shouts = sum(map(text.count, "#$%&*@^~<>{}")), text.count("|"), text.count("!") + text.count("?")
    lines = text.split("\n")
    return (math.log1p(n), len(text) / n, len(set(words)) / n, math.log1p(repeats), repeats / n, math.log1p(capitals), capitals / n,
            math.log1p(symbols), symbols / n, math.log1p(bars), bars / n, math.log1p(shouts), shouts / n,
            sum(map(text.count, "0123456789")) / len(text), (text.count(".") + text.count(",")) / n, len(lines) / n, len(set(lines)) / len(lines))


def _leaves(slopes: np.ndarray, weights: np.ndarray, depth: int) -> np.ndarray:
    """Values of a tree over neighbouring bins that lowers the loss; 0 where no split is worth it."""
    value = np.full(len(slopes), -slopes.sum() / (weights.sum() + RESTRAINT))
    if depth and len(slopes) > 1:
        left, left_weight = slopes.cumsum()[:-1], weights.cumsum()[:-1]
        right, right_weight = slopes.sum() - left, weights.sum() - left_weight
        gain = left ** 2 / (left_weight + RESTRAINT) + right ** 2 / (right_weight + RESTRAINT)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] - slopes.sum() ** 2 / (weights.sum() + RESTRAINT) > LEAST_GAIN:
            value = np.concatenate((_leaves(slopes[:cut], weights[:cut], depth - 1), _leaves(slopes[cut:], weights[cut:], depth - 1)))
    return value


def _pair_leaves(slopes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Values of a tree that splits a table of two features by one and then by the other, and its gain."""
    best = np.zeros_like(slopes), 0.0
    for turned in (False, True):
        s, w = (slopes.T, weights.T) if turned else (slopes, weights)
        for cut in range(1, len(s)):
            value = np.vstack([np.tile(_leaves(s[part].sum(0), w[part].sum(0), 1), (len(s[part]), 1))
                               for part in (slice(cut), slice(cut, None))])
            gain = -float((value * s + value ** 2 * w / 2).sum())
            if gain > best[1]:
                best = value.T if turned else value, gain
    return best


@dataclass(frozen=True)
class QualityModel:
    """``cuts`` between the bins of each feature, a table per feature and per pair, and the constant."""

    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]
    constant: float

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, j], "right") for j, c in enumerate(self.cuts)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality, 0 to 1, per row of feature values."""
        bins = self.bins(x)
        total = self.constant + sum(t[b] for t, b in zip(self.tables, bins))
        coarse = bins * PAIR_BINS // BINS
        return sigmoid(total + sum(t[coarse[i], coarse[j]] for (i, j), t in zip(self.pairs, self.pair_tables)))


def fit_quality(x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Fit the model to feature rows ``x`` and 0/1 labels ``y``; with one kind of label the score is constant."""
    cuts = [np.unique(np.quantile(c, np.arange(1, BINS) / BINS)) if len(c) else np.zeros(0) for c in x.T]
    rate = (y.sum() + 1) / (len(y) + 2)
    model = QualityModel(cuts, [np.zeros(BINS) for _ in cuts], [], [], math.log(rate / (1 - rate)))
    if len(set(y)) < 2:
        return model
    bins, total = model.bins(x), np.full(len(y), model.constant)
    for _ in range(ROUNDS):
        for table, own in zip(model.tables, bins):
            p = sigmoid(total)
            step = RATE * _leaves(np.bincount(own, p - y, BINS), np.bincount(own, p * (1 - p), BINS), 2)
            table += step
            total += step[own]

    def pair_tree(cell: np.ndarray) -> tuple[np.ndarray, float]:
        p, cells = sigmoid(total), PAIR_BINS ** 2
        return _pair_leaves(np.bincount(cell, p - y, cells).reshape(PAIR_BINS, -1), np.bincount(cell, p * (1 - p), cells).reshape(PAIR_BINS, -1))

    coarse = bins * PAIR_BINS // BINS
    cell_of = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(len(cuts)), 2)}
    model.pairs.extend(sorted(cell_of, key=lambda pair: -pair_tree(cell_of[pair])[1])[:PAIRS])
    model.pair_tables.extend(np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs)
    for _ in range(PAIR_ROUNDS):
        for pair, table in zip(model.pairs, model.pair_tables):
            step = RATE * pair_tree(cell_of[pair])[0]
            table += step
            total += step.ravel()[cell_of[pair]]
    return model


def train_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality") -> QualityModel:
    """Fit the model on the documents that ``labels`` marks as good (1) or not (0); NULL labels and ids are ignored."""
    marked = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1)")
    share = TRAINING_ROWS / max(marked.count(), 1)
    chosen = marked.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(0.97 * share * (1 << 20))).dropDuplicates(["id"])

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "x": [list(text_features(t)) for t in batch["text"]]})

    sample = (docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
              .join(F.broadcast(chosen.limit(TRAINING_ROWS)), "id").mapInPandas(measure, "id long, label int, x array<double>")
              .toPandas().sort_values("id", kind="stable"))
    return fit_quality(np.array(sample["x"].tolist(), float).reshape(-1, len(FEATURES)), sample["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with the quality score of each whole text in ``score_column`` (replaced if it exists)."""
    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(model.score(np.array([text_features(t) for t in texts], float).reshape(len(texts), len(FEATURES))))

    return docs.withColumn(score_column, score(F.col(text_column).cast("string")))
