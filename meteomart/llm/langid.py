"""Identify the language of whole texts with a small convolutional network over bytes.

Filters of several widths slide over a window of bytes, each filter keeps its highest
response, and a softmax layer turns these into language probabilities.  A filter of width w is
w tables with a value per byte, so convolution is table look-ups and sums.  The network is
trained with numpy on a bounded sample of labelled texts and then applied to all windows of
every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 256  # bytes
WIDTHS = (2, 3, 4)
FILTERS = 12  # per width
UNKNOWN = "und"


def _symbols() -> np.ndarray:
    """Bytes as the network sees them: letters in one case, and all digits alike."""
    out = np.arange(256, dtype=np.int64)
    out[65:91] += 32
    out[48:58] = 48
    return out


_SYMBOLS = _symbols()


def windows(text: str) -> np.ndarray:
    """All bytes of a text in rows of ``WINDOW``; the last row is filled with spaces."""
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    padded = np.full(max(1, -(-len(data) // WINDOW)) * WINDOW, 32, np.uint8)
    padded[:len(data)] = data
    return _SYMBOLS[padded].reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """``tables[w][i]``: filter values of each byte at place i of the filters of width w."""

    languages: list[str]
    tables: list[np.ndarray]  # (width, 256, FILTERS)
    weights: np.ndarray  # (len(WIDTHS) * FILTERS, languages)
    bias: np.ndarray

    def pooled(self, rows: np.ndarray, at: bool = False):
        """Highest response of each filter per row, and on request where it lies."""
        best, where = [], []
        for table in self.tables:
            width = len(table)
            n = rows.shape[1] - width + 1
            total = np.take(table[0], rows[:, :n], axis=0)
            for i in range(1, width):
                total += np.take(table[i], rows[:, i:i + n], axis=0)
            if at:
                where.append(total.argmax(axis=1))
            best.append(total.max(axis=1))
        return (np.concatenate(best, axis=1), where) if at else np.concatenate(best, axis=1)

    def log_probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.weights + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and probability per text, by the mean log-probability of its windows.

        A text without any letter is of no language, with probability 0.
        """
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not known:
            return names, scores
        rows = [windows(texts[i]) for i in known]
        sizes = np.array([len(r) for r in rows])
        every = np.concatenate(rows)
        logs = np.concatenate([self.log_probabilities(self.pooled(every[at:at + 64]))
                               for at in range(0, len(every), 64)])
        mean = np.add.reduceat(logs, np.cumsum(sizes) - sizes) / sizes[:, None]
        chances = np.exp(mean - mean.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        scores[known] = chances.max(axis=1)
        for i, best in zip(known, chances.argmax(axis=1)):
            names[i] = self.languages[best]
        return names, scores


def train(texts: list[str], labels: list[str], steps: int = 1500, seed: int = 0) -> ByteNetwork:
    """Fit the network by Adam on random windows of the texts, languages drawn evenly."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    rows = [[] for _ in languages]
    for text, label in zip(texts, labels):
        rows[languages.index(label)].append(windows(text))
    pools = [np.concatenate(r) for r in rows]
    net = ByteNetwork(
        languages,
        [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        rng.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32))
    params = [*net.tables, net.weights, net.bias]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    size = 32
    for step in range(1, steps + 1):
        wanted = rng.integers(len(languages), size=size)
        batch = np.stack([pools[k][rng.integers(len(pools[k]))] for k in wanted])
        pooled, where = net.pooled(batch, at=True)
        active = np.maximum(pooled, 0)
        error = np.exp(net.log_probabilities(pooled))
        error[np.arange(size), wanted] -= 1
        error /= size
        back = (error @ net.weights.T) * (pooled > 0)
        grads = []
        for k, width in enumerate(WIDTHS):
            grad = np.zeros_like(net.tables[k])
            part = back[:, k * FILTERS:(k + 1) * FILTERS]
            for i in range(width):  # only the bytes under a filter's highest response learn
                seen = np.take_along_axis(batch, where[k] + i, axis=1)
                np.add.at(grad[i], (seen, np.arange(FILTERS)[None, :]), part)
            grads.append(grad)
        grads += [active.T @ error, error.sum(axis=0)]
        for p, g, m, v in zip(params, grads, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def train_language_model(labelled: DataFrame, text_col: str = "text", label_col: str = "lang",
                         per_language: int = 300) -> ByteNetwork | None:
    """Train on at most ``per_language`` different texts of each language, chosen by a hash of the text.

    Null labels and texts without letters teach nothing.  None if nothing is left to learn.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).filter(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")).distinct()
    place = F.row_number().over(Window.partitionBy("label").orderBy("order", "text"))
    sample = (rows.withColumn("order", F.xxhash64("text")).withColumn("place", place)
              .filter(F.col("place") <= per_language).orderBy("label", "place")
              .select("text", "label").toPandas())
    if not len(sample):
        return None
    return train(sample["text"].tolist(), sample["label"].tolist())


def identify_languages(docs: DataFrame, network: ByteNetwork | None,
                       text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1); columns of these names are replaced.

    A null text, or one without letters, has language ``und`` and score 0, and so has every
    text without a network.
    """
    @F.pandas_udf("lang_pred string, score double")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            names, scores = [], []
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256].tolist()
                found = network.predict(part) if network else ([UNKNOWN] * len(part), np.zeros(len(part)))
                names += found[0]
                scores += found[1].tolist()
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return (docs.withColumn("__language", run(F.col(text_col)))
            .withColumns({"lang_pred": F.col("__language.lang_pred"),
                          "score": F.col("__language.score")}).drop("__language"))


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` parts by the CRC-32 of its key's text."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))
