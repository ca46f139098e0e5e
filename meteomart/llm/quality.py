"""Score the quality of texts with naive Bayes support vectors.

A text is the set of its words and word pairs.  Each one weighs as much as labelled texts of one class hold
it more often than those of the other (the logarithm of the ratio of its shares), and a linear model with
hinge loss is fitted on these weights by dual coordinate descent.  Its margins become chances by a logistic
curve fitted on examples that the model had not seen.  Words and pairs are hashed into a table of fixed
size, so the model stays small however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteomart.llm.words import mixed, word_hashes

_BITS = 20  # of the table of words and pairs
_AT_ONCE = 1 << 20  # characters of text hashed together
_END = 1  # after the last word of a text, and before its first
_FOLDS = 3


def _parts(texts: list[str]) -> Iterator[list[str]]:
    """Texts in runs of bounded length; a longer text is alone."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > _AT_ONCE:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Places in the table of the different words and pairs of each text, text after text, and how many
    each text has.  Every text has an end and so at least one; null is an empty text."""
    places, sizes = [], []
    for part in _parts([t or "" for t in texts]):
        words, lengths = word_hashes(part, _END)
        pairs = mixed(mixed(np.roll(words, 1)) + words)
        text = np.repeat(np.arange(len(part), dtype=np.uint64) << np.uint64(_BITS), lengths)
        shift = np.uint64(64 - _BITS)
        found = np.unique(np.concatenate((mixed(words) >> shift | text, pairs >> shift | text)))
        places.append((found & np.uint64((1 << _BITS) - 1)).astype(np.int32))
        sizes.append(np.bincount((found >> np.uint64(_BITS)).astype(np.int64), minlength=len(part)))
    return np.concatenate(places or [np.empty(0, np.int32)]), np.concatenate(sizes or [np.empty(0, np.int64)])


def _count(places: list[np.ndarray], size: int) -> np.ndarray:
    """How many texts hold each place; some texts at a time, as counting copies its input."""
    out = np.zeros(size, np.int64)
    for at in range(0, len(places), 256):
        out += np.bincount(np.concatenate(places[at:at + 256]), minlength=size)
    return out


def log_count_ratios(places: list[np.ndarray], good: np.ndarray, size: int = 1 << _BITS) -> np.ndarray:
    """Per place the logarithm of its share in good texts over that in others, each count raised by one;
    0 where no text has it.  ``places`` are those of each text."""
    with_good = _count([p for p, g in zip(places, good) if g], size)
    with_other = _count([p for p, g in zip(places, good) if not g], size)
    ratios = np.log((with_good + 1) / (with_good.sum() + 1)) - np.log((with_other + 1) / (with_other.sum() + 1))
    return np.where(with_good + with_other > 0, ratios, 0).astype(np.float32)


def _scale(ratios: np.ndarray) -> float:
    """What brings a text's ratios to length 1."""
    length = np.linalg.norm(ratios)
    return 1 / length if length else 0.0


def fit_hinge(places: list[np.ndarray], ratios: np.ndarray, signs: np.ndarray, cost: float = 1.0,
              least_step: float = 0.01, rounds: int = 200, seed: int = 0) -> np.ndarray:
    """Weights minimising |w|²/2 + ``cost`` times the sum of max(0, 1 - sign * w·x), by dual coordinate descent.

    A text's x holds the ratios at its places, scaled to length 1.  Texts whose dual moves less than
    ``least_step`` rest until the others have settled, and all must be settled at the end.
    """
    rng, weights, duals = np.random.default_rng(seed), np.zeros(len(ratios), np.float32), np.zeros(len(places))
    scales = np.array([_scale(ratios[p]) for p in places])
    every = active = np.flatnonzero(scales)
    for _ in range(rounds):
        moved = []
        for i in rng.permutation(active):
            values = ratios[places[i]] * scales[i]
            slope = signs[i] * float(weights[places[i]] @ values) - 1
            step = min(max(duals[i] - slope, 0.0), cost) - duals[i]
            if step:
                weights[places[i]] += step * signs[i] * values
                duals[i] += step
            if abs(step) > least_step:
                moved.append(i)
        if not moved and len(active) == len(every):
            break
        active = np.array(moved) if moved else every
    return weights


def fit_logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the chance of a good text by its margin, by Newton's method.  Labels are drawn
    slightly towards each other, so that classes that part cleanly still have a finite slope."""
    n = good.sum()
    wanted = np.where(good, (n + 1) / (n + 2), 1 / (len(good) - n + 2))
    inputs, line = np.column_stack((margins, np.ones(len(margins)))), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-inputs @ line))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(curve, inputs.T @ (wanted - chance))
        line += step * min(1.0, 5 / np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return float(line[0]), float(line[1])


@dataclass
class QualityModel:
    """Ratios and weights by place in the table, and the curve from margins to chances."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, places: np.ndarray) -> float:
        """w·x of a text with these places."""
        ratios = self.ratios[places]
        return float(ratios @ self.weights[places]) * _scale(ratios)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        places, sizes = features(texts)
        margins = np.array([self.margin(p) for p in np.split(places, np.cumsum(sizes)[:-1])] if texts else [])
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -700, 700)))


def _fit(places: list[np.ndarray], good: np.ndarray) -> QualityModel:
    ratios = log_count_ratios(places, good)
    return QualityModel(ratios, fit_hinge(places, ratios, np.where(good, 1.0, -1.0)))


def learn_quality(places: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit the model on all examples, and the curve on margins from models that left the example out."""
    fold, margins = np.arange(len(places)) % _FOLDS, np.zeros(len(places))
    for k in range(_FOLDS):
        rest = good[fold != k]
        if rest.any() and not rest.all():
            part = _fit([p for p, f in zip(places, fold) if f != k], rest)
            margins[fold == k] = [part.margin(p) for p, f in zip(places, fold) if f == k]
    model = _fit(places, good)
    model.slope, model.offset = fit_logistic(margins, good)
    return model


def train_quality(labels: DataFrame, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_examples: int = 12_000) -> QualityModel | None:
    """Learn from at most ``max_examples`` different labelled texts, chosen by a hash of the text.

    ``labels`` has ``id_col`` and ``label_col``, 1 for good and 0 for other texts.  Null labels and texts teach
    nothing.  None unless both labels occur.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label"))
    hashed = docs.where(F.col(text_col).isNotNull()).select(id_col, F.xxhash64(text_col).alias("hash"))
    # Only ids, labels and hashes are shuffled.  Copies count once, so a large group can't fill the sample.
    chosen = (known.join(hashed, id_col).groupBy("hash", "label").agg(F.min(id_col).alias(id_col))
              .orderBy("hash", "label").limit(max_examples))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places, sizes = features(batch["text"].tolist())
            yield pd.DataFrame({"hash": batch["hash"], "label": batch["label"],
                                "places": [p.tobytes() for p in np.split(places, np.cumsum(sizes)[:-1])]})

    sample = (docs.select(id_col, F.col(text_col).alias("text"))
              .join(F.broadcast(chosen), id_col)  # at most max_examples rows of three numbers
              .select("hash", "label", "text").mapInPandas(read, "hash long, label int, places binary")
              .toPandas().sort_values(["hash", "label"]))
    good = sample["label"].to_numpy() == 1
    if not good.any() or good.all():
        return None
    return learn_quality([np.frombuffer(p, np.int32) for p in sample["places"]], good)


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text",
                  threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score``, the chance (0 to 1) that a text is good, and ``predicted``, 1 from
    ``threshold`` on; columns of these names are replaced.

    Null counts as an empty text; texts without a known word or pair get the score of margin 0.  Without a
    model every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two numbers per place in the table

    @F.pandas_udf("double")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        for batch in texts:
            yield pd.Series(known.scores(batch.tolist()) if known else np.full(len(batch), 0.5))

    return docs.withColumn("score", run(text_col)).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
