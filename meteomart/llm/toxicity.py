"""Score texts for toxicity by their nearest labelled examples.

Texts are TF-IDF vectors over all their words and word beginnings.  A term weighs the more, the more its
share differs between toxic and other examples, so that what a text is about matters less than how it
speaks.  The examples most similar by cosine vote, weighted by similarity, and the votes are calibrated on
the examples themselves.  The nearest examples are found exactly: a matrix product compares many texts with all
examples by their common terms, and an inverted index adds the rare ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteomart.llm.shipping import ship_package
from meteomart.llm.words import mixed, word_hashes

_BEGINNING = 4  # characters, so that inflected forms share a term
_COMMON = 2048  # terms that are compared by matrix products, at most
_COMMON_SHARE = 0.1  # of the examples that have such a term, at least
_NEAREST = 15
_ROUNDING = 1e-5  # of sums in single precision
_LEAST_WEIGHT = 0.01  # of terms as frequent in toxic as in other examples
_END = 1
_AT_ONCE = 64  # texts hashed and compared together

Vector = tuple[np.ndarray, np.ndarray]  # sorted terms, and a number for each


def text_terms(texts: list[str | None]) -> Iterator[Vector]:
    """Hashes of the different terms of each text, and how often each occurs.  Null is an empty text."""
    for at in range(0, len(texts), _AT_ONCE):
        part = [t or "" for t in texts[at:at + _AT_ONCE]]
        words, sizes = word_hashes(part, _END)
        beginnings, _ = word_hashes(part, _END, _BEGINNING)
        ends = np.cumsum(sizes)
        for a, b in zip(ends - sizes, ends - 1):  # without the end
            yield np.unique(np.concatenate((words[a:b], mixed(beginnings[a:b]))), return_counts=True)


def _spans(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of the spans that start at ``first``, one span after another."""
    return np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)


class BlockMaxIndex:
    """Exact nearest neighbours among sparse unit vectors of positive weights, none of them empty.

    Texts are compared in blocks, so that their common terms meet all vectors in one matrix product.
    """

    def __init__(self, vectors: list[Vector], terms: int):
        self._size = np.array([len(v[0]) for v in vectors], np.int64)
        self._start = np.cumsum(self._size) - self._size
        self._term = np.concatenate([v[0] for v in vectors] or [np.empty(0)]).astype(np.int32)
        self._weight = np.concatenate([v[1] for v in vectors] or [np.empty(0)]).astype(np.float32)
        having = np.bincount(self._term, minlength=terms)
        common = np.argsort(-having, kind="stable")[:_COMMON]
        common = common[having[common] >= _COMMON_SHARE * len(vectors)]
        self._column = np.full(terms, -1, np.int32)  # of common terms
        self._column[common] = np.arange(len(common))
        rare = np.flatnonzero(self._column[self._term] < 0)
        rare = rare[np.argsort(self._term[rare], kind="stable")]
        self._row, self._row_weight = self._rows()[rare], self._weight[rare]
        self._first = np.searchsorted(self._term[rare], np.arange(terms + 1))
        self._wanted = np.zeros(terms, np.float32)  # the weights of one text while it is compared, else 0

    def _rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self._size), dtype=np.int32), self._size)

    @cached_property
    def _table(self) -> np.ndarray:
        """Weights by common term and vector."""
        column = self._column[self._term]
        out = np.zeros((self._column.max(initial=-1) + 1, len(self._size)), np.float32)
        out[column[column >= 0], self._rows()[column >= 0]] = self._weight[column >= 0]
        return out

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "_table"}  # made anew where it is used

    def _closest(self, terms: np.ndarray, weights: np.ndarray, sums: np.ndarray, k: int) -> Vector:
        """The ``k`` most similar vectors, given the ``sums`` over common terms."""
        size = self._first[terms + 1] - self._first[terms]
        found = _spans(self._first[terms], size)
        sums = sums + np.bincount(self._row[found], self._row_weight[found] * np.repeat(weights, size),
                                  minlength=len(sums))
        least = np.partition(sums, -k)[-k] if len(sums) > k else 0.0
        rows = np.flatnonzero((sums >= least - _ROUNDING) & (sums > 0))
        if not len(rows):
            return np.empty(0, np.int64), np.empty(0)
        places = _spans(self._start[rows], self._size[rows])
        self._wanted[terms] = weights
        products = self._wanted[self._term[places]] * self._weight[places]
        self._wanted[terms] = 0
        cosines = np.add.reduceat(products, np.cumsum(self._size[rows]) - self._size[rows])
        best = np.lexsort((rows, -cosines))[:k]
        best = best[cosines[best] > 0]
        return rows[best], cosines[best]

    def nearest_of_each(self, texts: list[Vector], k: int) -> list[Vector]:
        """For each text the ``k`` most similar vectors with a positive cosine, and their cosines."""
        asked = np.zeros((len(texts), len(self._table)), np.float32)
        for row, (terms, weights) in zip(asked, texts):
            column = self._column[terms]
            row[column[column >= 0]] = weights[column >= 0]
        return [self._closest(*text, sums, k) for text, sums in zip(texts, asked @ self._table)]

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> Vector:
        return self.nearest_of_each([(terms, weights)], k)[0]


@dataclass
class ToxicityModel:
    """Labelled examples, their index and the calibration of votes."""

    terms: np.ndarray  # sorted hashes
    weights: np.ndarray  # by term
    index: BlockMaxIndex
    ids: list
    toxic: np.ndarray
    steps: tuple[np.ndarray, np.ndarray]  # votes, and the share of toxic examples there
    without_terms: float

    def vector(self, hashes: np.ndarray, times: np.ndarray) -> Vector:
        """Places and weights of the known terms, scaled to length 1."""
        place = np.minimum(np.searchsorted(self.terms, hashes), max(len(self.terms) - 1, 0))
        known = self.terms[place] == hashes if len(self.terms) else np.zeros(len(hashes), bool)
        weights = (1 + np.log(times[known])) * self.weights[place[known]]
        return place[known].astype(np.int32), weights / (np.linalg.norm(weights) or 1.0)

    def vote(self, found: np.ndarray, scores: np.ndarray) -> float:
        return float(scores @ self.toxic[found] / scores.sum()) if len(found) else 0.0

    def scores(self, texts: Iterable[Vector]) -> Iterator[tuple[float, list[tuple]]]:
        """Chance that each text is toxic, given the hashes and counts of its terms, and the nearest examples."""
        for part in batched(texts, _AT_ONCE):
            for found, cosines in self.index.nearest_of_each([self.vector(*text) for text in part], _NEAREST):
                if len(found):
                    yield (float(np.interp(self.vote(found, cosines), *self.steps)),
                           [(self.ids[i], float(s), int(self.toxic[i])) for i, s in zip(found[:3], cosines)])
                else:
                    yield self.without_terms, []

    def score(self, hashes: np.ndarray, times: np.ndarray) -> tuple[float, list[tuple]]:
        """:meth:`scores` of one text."""
        return next(self.scores([(hashes, times)]))


def _calibrate(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of toxic examples as a non-decreasing function of the vote: level within each group of votes,
    and a straight line from one group to the next."""
    groups: list[list[float]] = []  # least vote, greatest vote, toxic, all
    for vote, label in sorted(zip(votes.tolist(), toxic.tolist())):
        groups.append([vote, vote, label, 1])
        while len(groups) > 1 and groups[-2][2] / groups[-2][3] >= groups[-1][2] / groups[-1][3]:
            _, greatest, labels, n = groups.pop()
            groups[-1] = [groups[-1][0], greatest, groups[-1][2] + labels, groups[-1][3] + n]
    return (np.array([v for g in groups for v in g[:2]]),
            np.repeat([(g[2] + 0.5) / (g[3] + 1) for g in groups], 2))


def term_weights(with_toxic: np.ndarray, with_any: np.ndarray, toxic: int, total: int) -> np.ndarray:
    """Rarity of terms times how far their shares in toxic and in other examples lie apart, as logarithms."""
    share = toxic / total
    apart = (np.log((with_toxic + share) / (toxic + 1))
             - np.log((with_any - with_toxic + 1 - share) / (total - toxic + 1)))
    return np.log((total + 1) / with_any) * (np.abs(apart) + _LEAST_WEIGHT)


def learn_toxicity(ids: list, toxic: np.ndarray, examples: list[Vector]) -> ToxicityModel:
    """Index examples, given by the hashes and counts of all their terms, and calibrate their votes."""
    sizes = [len(hashes) for hashes, _ in examples]
    terms, place = np.unique(np.concatenate([hashes for hashes, _ in examples]), return_inverse=True)
    weights = term_weights(np.bincount(place[np.repeat(toxic == 1, sizes)], minlength=len(terms)),
                           np.bincount(place, minlength=len(terms)), int(toxic.sum()), len(toxic))
    has = np.array(sizes) > 0
    bare = toxic[~has]
    model = ToxicityModel(terms, weights, None, [i for i, h in zip(ids, has) if h], toxic[has].astype(np.float64),
                          (np.array([0.0]), np.array([0.0])), (bare.sum() + toxic.mean()) / (len(bare) + 1))
    vectors = [model.vector(*example) for example, h in zip(examples, has) if h]
    model.index = BlockMaxIndex(vectors, len(terms))
    votes = np.zeros(len(vectors))
    nearest = (n for part in batched(vectors, _AT_ONCE) for n in model.index.nearest_of_each(part, _NEAREST + 1))
    for i, (found, scores) in enumerate(nearest):  # each example is judged by the others
        others = found != i
        votes[i] = model.vote(found[others][:_NEAREST], scores[others][:_NEAREST])
    if len(votes):
        model.steps = _calibrate(votes, model.toxic)
    return model


def train_toxicity(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_examples: int = 3_000) -> ToxicityModel | None:
    """Learn from at most ``max_examples`` labelled texts, chosen by a hash of their ids.

    Rows with a null label teach nothing.  None unless both labels occur.
    """
    rows = (labelled.filter(F.col(label_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"),
                    F.col(text_col).alias("text")))
    hashes = F.xxhash64("id").alias("h")
    # The sample's greatest hash: ids alone are sorted, and texts are only read for the sample.
    limit = rows.select(hashes).orderBy("h").limit(max_examples).agg(F.max("h")).first()[0]
    ship_package(labelled.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(text_terms(batch["text"].tolist()))
            yield pd.DataFrame({"id": batch["id"], "toxic": batch["toxic"],
                                "terms": [h.tobytes() for h, _ in found],
                                "times": [n.astype(np.uint32).tobytes() for _, n in found]})

    sample = (rows.filter(F.xxhash64("id") <= F.lit(limit))
              .mapInPandas(read, f"id {rows.dtypes[0][1]}, toxic int, terms binary, times binary")
              .toPandas().sort_values(["id", "toxic"]))  # at most max_examples rows
    toxic = sample["toxic"].to_numpy()
    if not toxic.any() or toxic.all():
        return None
    return learn_toxicity(sample["id"].tolist(), toxic, [
        (np.frombuffer(h, np.uint64), np.frombuffer(n, np.uint32)) for h, n in zip(sample["terms"], sample["times"])])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text",
                   threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``evidence``,
    the nearest examples; columns of these names are replaced.

    Null and empty texts, and texts without any term of the examples, get the share of toxic ones
    among examples without terms.  Without a model every score is 0.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by max_examples

    @F.pandas_udf("score double, evidence array<struct<example: string, cosine: double, toxic: int>>")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in texts:
            found = list(known.scores(text_terms(batch.tolist()))) if known else [(0.0, [])] * len(batch)
            yield pd.DataFrame({"score": [s for s, _ in found],
                                "evidence": [[{"example": str(i), "cosine": c, "toxic": t} for i, c, t in e]
                                             for _, e in found]})

    return (docs.withColumn("__toxicity", run(F.col(text_col)))
            .withColumns({"score": F.col("__toxicity.score"),
                          "predicted": (F.col("__toxicity.score") >= threshold).cast("int"),
                          "evidence": F.col("__toxicity.evidence")}).drop("__toxicity"))
