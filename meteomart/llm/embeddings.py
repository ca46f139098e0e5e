"""Near-duplicate embeddings by E8 lattice hashing and exact cosine.

Unit vectors are projected at random to eight numbers and fall into the cell of the nearest E8
lattice point.  Vectors with a high cosine fall into the same cell or into neighbouring ones, so
each vector is stored at home and compared with the vectors in its own and the closest
neighbouring cells, in several tables with different projections.  With the defaults, a pair with
cosine 0.9 is met with a chance above 0.98, and closer pairs nearly always.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteomart.llm.components import connected_components
from meteomart.llm.lattice import cells
from meteomart.llm.shipping import ship_package
from meteomart.session import run_folder

TABLES, PROBES, SCALE = 6, 4, 0.55
_BLOCK = 2048  # vectors on either side of one comparison


def cell_keys(vectors: np.ndarray, table: int, scale: float, probes: int) -> np.ndarray:
    """Keys of the home cell and the closest neighbours, as (vectors, 1 + probes)."""
    size = vectors.shape[1]
    rng = np.random.default_rng((table, size))
    found = cells(vectors @ rng.normal(0, scale, (size, 8)), probes)
    mix = rng.integers(-1 << 62, 1 << 62, 8) | 1
    return ((2 * found).astype(np.int64) * mix).sum(axis=2) + size


def _unit(packed: pd.Series) -> np.ndarray:
    """Vectors of one length, stored as doubles."""
    rows = np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """One row per different vector with its smallest id and its number of copies."""
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN isn't less
    nonzero = F.exists(v, lambda x: x != 0)
    return (vectors.filter(v.isNotNull() & finite & nonzero & F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("id"), v.cast("array<double>").alias("vector"))
            .groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))


def _place(distinct: DataFrame, tables: int, probes: int, scale: float) -> DataFrame:
    """Each vector once per table at home, and once in every cell that it searches."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = batch["vector"].map(lambda v: np.asarray(v, np.float64).tobytes())
            for _, part in packed.groupby(packed.str.len()):
                same = batch.loc[part.index, ["id", "copies"]].assign(packed=part)
                for table in range(tables):
                    keys = cell_keys(_unit(part), table, scale, probes)
                    yield same.assign(table=table, cell=keys[:, 0], searches=False)
                    for k in range(1 + probes):
                        yield same.assign(table=table, cell=keys[:, k], searches=True)

    return distinct.mapInPandas(
        run, "id long, copies long, packed binary, table int, cell long, searches boolean")


def _compare(rows: pd.DataFrame, threshold: float, probes: int, scale: float) -> pd.DataFrame:
    """Links between the searching and the stored vectors of a cell, as their number for each
    vector and a link to the smallest id that it is joined with."""
    table = int(rows["table"].iloc[0])
    asks, held = rows[rows["searches"]], rows[~rows["searches"]]
    none = pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")
    if not len(asks) or not len(held):
        return none
    a, b = _unit(asks["packed"]), _unit(held["packed"])
    i, j = asks["id"].to_numpy(), held["id"].to_numpy()
    linked = (a @ b.T >= threshold) & (i[:, None] < j[None, :])
    use_a, use_b = linked.any(axis=1), linked.any(axis=0)
    if not use_a.any():
        return none
    linked, a, b, i, j = linked[use_a][:, use_b], a[use_a], b[use_b], i[use_a], j[use_b]
    root_a, root_b = i.copy(), j.copy()
    while True:
        new_b = np.minimum(root_b, np.where(linked, root_a[:, None], root_b[None, :]).min(axis=0))
        new_a = np.minimum(root_a, np.where(linked, new_b[None, :], root_a[:, None]).min(axis=1))
        if (new_a == root_a).all() and (new_b == root_b).all():
            break
        root_a, root_b = new_a, new_b
    for earlier in range(table):  # a pair counts in the first table where it meets
        searched = cell_keys(a, earlier, scale, probes)
        home = cell_keys(b, earlier, scale, 0)[:, 0]
        for k in range(1 + probes):
            linked &= searched[:, k, None] != home[None, :]
    weight_a, weight_b = asks["copies"].to_numpy()[use_a], held["copies"].to_numpy()[use_b]
    return pd.DataFrame({"id": np.concatenate((i, j)),
                         "links": np.concatenate((linked @ weight_b, weight_a @ linked)),
                         "root": np.concatenate((root_a, root_b))})


def embedding_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     threshold: float = 0.9, tables: int = TABLES, probes: int = PROBES,
                     scale: float = SCALE) -> DataFrame:
    """``(id, n_links, component_id, kept)`` per row: how many other vectors have a cosine of at
    least ``threshold`` with it, the smallest id reachable over such links, and whether that is
    its own.

    Null and zero vectors and those with null or non-finite parts link with nothing, nor do
    vectors of different lengths.  Equal vectors are compared once.  A cell with many vectors is
    compared in blocks by different tasks.  A greater ``scale`` makes cells smaller, which suits
    more vectors but needs more tables.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "embeddings")
    _usable(vectors, id_col, vector_col).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    _place(distinct, tables, probes, scale).write.parquet(f"{folder}/cells")
    placed = spark.read.parquet(f"{folder}/cells")
    # A vector that is alone in a cell, or looks into an empty one, has nothing to meet there.
    asks = F.sum(F.col("searches").cast("int"))
    sizes = (placed.groupBy("table", "cell").agg(asks.alias("asks"), (F.count(F.lit(1)) - asks).alias("held"))
             .filter("held > 0 and asks + held > 2")
             .select("table", "cell", F.ceil(F.col("asks") / _BLOCK).cast("int").alias("asking"),
                     F.ceil(F.col("held") / _BLOCK).cast("int").alias("holding")))
    blocks, own = placed.join(sizes, ["table", "cell"]), F.xxhash64("id")
    all_rows, all_columns = (F.sequence(F.lit(0), F.col(n) - 1) for n in ("asking", "holding"))
    one_row, one_column = (F.array(F.pmod(own, F.col(n)).cast("int")) for n in ("asking", "holding"))
    blocks = (blocks
              .withColumn("row", F.explode(F.when(F.col("searches"), one_row).otherwise(all_rows)))
              .withColumn("column", F.explode(F.when(F.col("searches"), all_columns).otherwise(one_column)))
              .select("id", "copies", "packed", "table", "cell", "searches", "row", "column"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return _compare(rows, threshold, probes, scale)

    (blocks.groupBy("table", "cell", "row", "column")
     .applyInPandas(compare, "id long, links long, root long").write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")
    joined = connected_components(links.select("id", "root"), f"{folder}/components")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (distinct.join(counts, "id", "left")
               .join(joined, F.col("id") == F.col("node"), "left")
               .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    rows = vectors.select(F.col(id_col), F.col(vector_col).cast("array<double>").alias("__vector"))
    return (rows.join(classes, F.col("__vector") == F.col("vector"), "left")
            .select(id_col, F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", F.col(id_col)).alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
