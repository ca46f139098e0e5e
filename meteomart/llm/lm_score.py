"""Score texts by the cross-entropy difference of two language models.

A target model is counted on texts of the wanted kind and a background model on the whole
corpus.  Both are models of word pairs over all words of the corpus, with the same smoothing.  A
text's score is the mean, over its words, of the background's surprise subtracted from the
target's: the lower it is, the more the text resembles the target.

The counts grow with the corpus, so no task holds them all.  Texts are dealt into blocks of a few
megabytes.  Each block sends its different words and pairs, cut into parts by their hashes, to be
added up, and gets back the sums of just these.  A frequent word is sent once a block, however often
it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteomart.llm.shipping import ship_package
from meteomart.llm.words import mixed, word_hashes
from meteomart.session import run_folder

_BLOCK = 8 << 20  # bytes of text
_LEAST_PARTS = 256
_HASHED = 64  # texts at once
_END = 1  # after the last word of a text, and before its first
_ALL = np.uint64(2)  # counts all words
WORD_PRIOR = 100.0  # words that the corpus' word frequencies weigh in the target model
PAIR_PRIOR = 200.0  # words that the word frequencies weigh after each word


class Block:
    """Words and word pairs of some texts, numbered by their places in the sorted ``keys``."""

    def __init__(self, texts: list[str], target: np.ndarray):
        found = [word_hashes(texts[i:i + _HASHED], _END) for i in range(0, len(texts), _HASHED)]
        self.sizes = np.concatenate([sizes for _, sizes in found])
        self.starts = np.cumsum(self.sizes) - self.sizes
        word, words = pd.factorize(np.concatenate([hashes for hashes, _ in found]))
        del found
        before = np.roll(word, 1)
        before[self.starts] = word[self.starts + self.sizes - 1]
        pair, pairs = pd.factorize(before * len(words) + word)
        keys = np.concatenate((words, mixed(mixed(words[pairs // len(words)]) + words[pairs % len(words)]), [_ALL]))
        order = np.argsort(keys)
        place = np.empty(len(keys), np.int64)
        place[order] = np.arange(len(keys))
        self.keys, self.all = keys[order], place[-1]
        self.word, self.before, self.pair = place[word], place[before], place[len(words) + pair]
        self.target = np.asarray(target, bool)

    def counts(self) -> np.ndarray:
        """How often each key occurs in target texts, and in all texts."""
        inside = np.repeat(self.target, self.sizes)
        out = np.zeros((2, len(self.keys)), np.int64)
        for row, chosen in zip(out, (inside, slice(None))):
            for places in (self.word[chosen], self.pair[chosen]):
                row += np.bincount(places, minlength=len(row))
            row[self.all] = len(self.word[chosen])
        return out

    def _own(self, places: np.ndarray) -> np.ndarray:
        """How often the word or pair at each place occurs in the same text, if that is a target."""
        out = np.zeros(len(places), np.int64)
        text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        inside = self.target[text]
        again, _ = pd.factorize(text[inside] * len(self.keys) + places[inside])
        out[inside] = np.bincount(again)[again]
        return out

    def entropies(self, target: np.ndarray, every: np.ndarray) -> np.ndarray:
        """Mean surprise of both models at the words and the end of each text, in nats.

        ``target`` and ``every`` are the whole corpus' counts of ``keys``.  A target text is left
        out of the target counts that it is judged by, as it would resemble itself.
        """
        length = np.repeat(self.sizes * self.target, self.sizes)
        word, pair = target[self.word] - self._own(self.word), target[self.pair] - self._own(self.pair)
        previous = np.roll(word, 1)
        previous[self.starts] = word[self.starts + self.sizes - 1]
        common = every[self.word] / every[self.all]
        chances = (
            after_word(pair, previous, (word + WORD_PRIOR * common) / (target[self.all] - length + WORD_PRIOR)),
            after_word(every[self.pair], every[self.before], common))
        return np.stack([np.add.reduceat(-np.log(c), self.starts) / self.sizes for c in chances], axis=1)


def after_word(pair: np.ndarray, before: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Chance of a word after another, from the counts of the pair and of the word before and from
    the chance of the word anywhere."""
    return (pair + PAIR_PRIOR * common) / (before + PAIR_PRIOR)


def _packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones, and so on: the high ones are mostly 0 and compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _read(rows: pd.DataFrame) -> tuple[pd.DataFrame, Block]:
    """A block's texts; rows without text name the rows that are targets."""
    texts = rows[rows["text"].notna()]
    return texts, Block(texts["text"].tolist(), texts["row"].isin(rows["row"][rows["text"].isna()]).to_numpy())


def _count(rows: pd.DataFrame, parts: int) -> pd.DataFrame:
    """A block's keys and their counts, cut into ``parts`` equal ranges of hashes."""
    _, found = _read(rows)
    target, every = found.counts().astype(np.uint32)
    cuts = np.searchsorted(found.keys, _part_starts(parts)).tolist() + [len(found.keys)]
    out = [(rows["block"].iloc[0], n, _packed(np.diff(found.keys[a:b], prepend=np.uint64(0))),
            _packed(target[a:b]), _packed(every[a:b])) for n, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    return pd.DataFrame(out, columns=["block", "part", "keys", "target", "every"])


def _part_starts(parts: int) -> np.ndarray:
    return np.arange(parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)


def _add_up(part: pd.DataFrame) -> pd.DataFrame:
    """The sums over all blocks of the keys that each block has in this part."""
    place, _ = pd.factorize(np.concatenate([_unpacked(k, np.uint64).cumsum(dtype=np.uint64) for k in part["keys"]]))
    ends = np.cumsum(part["keys"].str.len().to_numpy() // 8)[:-1]
    out = part[["block", "part"]].copy()
    for name in ("target", "every"):
        # Sums of whole numbers are exact in floats up to 2^53.
        total = np.bincount(place, np.concatenate([_unpacked(n, np.uint32) for n in part[name]])).astype(np.int64)
        out[name] = [_packed(p) for p in np.split(total[place], ends)]
    return out


def _score(rows: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
    texts, found = _read(rows)
    sums = sums.sort_values("part")
    entropies = found.entropies(*(np.concatenate([_unpacked(p, np.int64) for p in sums[n]]) for n in ("target", "every")))
    return pd.DataFrame({"row": texts["row"].to_numpy(), "target_entropy": entropies[:, 0],
                         "background_entropy": entropies[:, 1]})


def cross_entropy_difference(docs: DataFrame, target: str | DataFrame, text_col: str = "text",
                             id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``score``, ``target_entropy`` and ``background_entropy`` in nats a word.

    Columns of these names are replaced.  ``target`` names a column that is true for target texts,
    or is a table with their ``id_col``, which spares joining it to the texts.  Null and empty texts
    have null scores.  Without any target text the target model knows only how
    frequent each word is in the corpus.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "language-models")

    @F.pandas_udf("long")
    def block_in_task(sizes: Iterator[pd.Series]) -> Iterator[pd.Series]:
        before = 0
        for batch in sizes:
            ends = before + batch.cumsum()
            before = ends.iloc[-1] if len(ends) else before
            yield ends // _BLOCK

    # Written once, as row numbers and blocks could differ if the rows were worked out again.
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    (docs.withColumns({"__row": F.monotonically_increasing_id(),
                       "__block": F.shiftleft(F.spark_partition_id().cast("long"), 32) + block_in_task(size)})
     .write.option("compression", "zstd").parquet(f"{folder}/texts"))
    stored = spark.read.parquet(f"{folder}/texts")
    filled = stored.filter(F.octet_length(text_col) > 0)
    wanted = filled.filter(F.col(target)) if isinstance(target, str) else filled.join(target, id_col, "left_semi")
    place = [F.col("__block").alias("block"), F.col("__row").alias("row")]
    texts = (filled.select(*place, F.col(text_col).alias("text"))
             .union(wanted.select(*place, F.lit(None).cast("string"))))
    parts = max(_LEAST_PARTS, stored.select("__block").distinct().count() // 2)

    sums = (texts.groupBy("block")
            .applyInPandas(lambda block: _count(block, parts),
                           "block long, part int, keys binary, target binary, every binary")
            .groupBy("part").applyInPandas(_add_up, "block long, part int, target binary, every binary"))
    scores = (texts.groupBy("block").cogroup(sums.groupBy("block"))
              .applyInPandas(_score, "row long, target_entropy double, background_entropy double")
              .select(F.col("row").alias("__row"), F.struct("target_entropy", "background_entropy").alias("__entropy")))
    return stored.join(scores, "__row", "left").withColumns({
        "score": F.col("__entropy.target_entropy") - F.col("__entropy.background_entropy"),
        "target_entropy": F.col("__entropy.target_entropy"),
        "background_entropy": F.col("__entropy.background_entropy")}).drop("__entropy", "__row", "__block")
