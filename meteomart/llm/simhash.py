"""Near-duplicate texts by SimHash fingerprints and anchor-point covering.

A fingerprint has 64 bits.  The anchors are the codewords of a covering code: the
product of two binary Golay codes of length 23 over the first 46 bits.  Golay codes
are perfect with radius 3, so each fingerprint has exactly one home anchor.  A
fingerprint within ``t`` bits of another lies within radius + t of the other's home
anchor, so it is copied to every anchor at that distance, and fingerprints are
compared with those at home there.  No pair within ``t`` bits is missed, and each is
met once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteomart.llm.components import connected_components
from meteomart.llm.shipping import ship_package
from meteomart.session import run_folder

_SEED = 42
_LENGTH, _RADIUS, _CHECK_BITS = 23, 3, 11
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles.

    A-Z are lower-cased and words end at ASCII white space.  Repeated shingles count
    each time.  A text with fewer words is one shingle; without any word it is 0.
    """
    words = text.encode("utf-8").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[-n:].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, n, 65536):
        part = np.array([digest(joined[a:b], _SEED) for a, b in
                         zip(starts[at:min(n, at + 65536)].tolist(), last[at:at + 65536])], "<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``(id, fingerprint long)`` per row; the long holds the 64 bits as they are."""
    @F.pandas_udf("long")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in batch],
                                     np.uint64).view(np.int64))

    return docs.select(F.col(id_col), run(F.col(text_col)).alias("fingerprint"))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial."""
    rest = words.astype(np.int64)
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        rest ^= np.where(rest >> bit & 1, _GENERATOR << (bit - _CHECK_BITS), 0)
    return rest


@lru_cache(maxsize=4)
def _patterns(distance: int) -> list[list[np.ndarray]]:
    """Per syndrome and extra distance 0 to ``distance`` beyond the covering radius,
    the bit patterns that lead from a word with that syndrome to a codeword."""
    by = [[[] for _ in range(distance + 1)] for _ in range(1 << _CHECK_BITS)]
    for weight in range(_RADIUS + distance + 1):
        errors = np.array([sum(1 << i for i in c) for c in combinations(range(_LENGTH), weight)],
                          np.int64)
        for s, e in zip(_syndromes(errors).tolist(), errors.tolist()):
            by[s][max(0, weight - _RADIUS)].append(e)
    return [[np.array(e, np.int64) for e in levels] for levels in by]


def anchors(prints: np.ndarray, distance: int) -> list[np.ndarray]:
    """For each fingerprint, its home anchor and then every other anchor that may be
    home to a fingerprint at most ``distance`` bits away."""
    table, mask = _patterns(distance), (1 << _LENGTH) - 1
    low = prints & mask
    high = prints >> _LENGTH & mask
    out = []
    for x, y, s, t in zip(low.tolist(), high.tolist(), _syndromes(low).tolist(),
                          _syndromes(high).tolist()):
        # Twelve leading bits name a codeword.
        near = [(x ^ e) >> _CHECK_BITS for e in table[s]]
        far = [((y ^ e) >> _CHECK_BITS) << 12 for e in table[t]]
        out.append(np.concatenate([np.add.outer(near[i], far[j]).ravel()
                                   for i in range(distance + 1)
                                   for j in range(distance + 1 - i)]))
    return out


def close_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs of ids whose fingerprints differ in at most ``distance`` bits.

    ``prints`` has one row per distinct fingerprint: ``(fingerprint, id)``.
    """
    @F.pandas_udf("array<long>")
    def anchors_of(values: pd.Series) -> pd.Series:
        return pd.Series(anchors(values.to_numpy(np.int64), distance))

    @F.pandas_udf("long")
    def home_of(values: pd.Series) -> pd.Series:
        return pd.Series([a[0] for a in anchors(values.to_numpy(np.int64), 0)], dtype="int64")

    ship_package(prints.sparkSession)
    home = prints.select(F.col("fingerprint").alias("x"), F.col("id").alias("a"),
                         home_of("fingerprint").alias("anchor"))
    copied = prints.select(F.col("fingerprint").alias("y"), F.col("id").alias("b"),
                           F.explode(anchors_of("fingerprint")).alias("anchor"))
    return home.join(copied, (home.anchor == copied.anchor) & (F.col("x") < F.col("y"))
                     & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= distance)).select("a", "b")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` per row of ``docs``.

    Documents link when their fingerprints differ in at most ``distance`` bits; the
    component is the smallest id reachable over links.  Null and empty texts have
    fingerprint 0 and link like any other.  Rows with a null id take part but never
    name a component, so one without any other id around it has a null component.
    Equal fingerprints, whatever their number, are compared once.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "simhash")
    fingerprints(docs, id_col, text_col, shingle_words).write.parquet(f"{folder}/fingerprints")
    rows = spark.read.parquet(f"{folder}/fingerprints")
    rows.groupBy("fingerprint").agg(F.min(id_col).alias("id")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    found = connected_components(close_fingerprints(distinct.filter("id is not null"), distance),
                                 f"{folder}/components")
    groups = distinct.join(found, F.col("id") == F.col("node"), "left").select(
        F.col("fingerprint").alias("__f"), F.coalesce("component", "id").alias("component_id"))
    return (rows.join(groups, F.col("fingerprint") == F.col("__f"))
            .select(id_col, "fingerprint", "component_id"))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``docs`` without those whose near-duplicate group has a smaller id.

    Rows that repeat an id are one document and stay or go together; rows with a null
    id stay.
    """
    copies = (simhash_groups(docs, id_col, text_col, shingle_words, distance)
              .filter(F.col(id_col) != F.col("component_id"))
              .select(F.col(id_col).alias("__copy")).distinct())
    return docs.join(copies, F.col(id_col) == F.col("__copy"), "left_anti")
