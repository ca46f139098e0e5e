"""Global positions equal a plain sort, under any partitioning."""

from pyspark.sql import functions as F

from meteomart.operators.positions import with_global_position


def test_positions_match_sorted_order(spark):
    rows = [(i % 7, (i * 37) % 101, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b int, id int")
    expected = [r[2] for r in sorted(rows)]
    for parts in (1, 5, 13):
        got = with_global_position(df.repartition(parts), [F.col("a"), F.col("b"), F.col("id")],
                                   total_col="n").collect()
        assert sorted(r.pos for r in got) == list(range(1, 3001))
        assert all(r.n == 3000 for r in got)
        assert [r.id for r in sorted(got, key=lambda r: r.pos)] == expected


def test_runs_of_equal_keys_get_distinct_positions(spark):
    df = spark.createDataFrame([(1,)] * 1000 + [(0,)] * 10 + [(2,)] * 5, "k int")
    got = with_global_position(df.repartition(8), [F.col("k")]).collect()
    by_pos = sorted(got, key=lambda r: r.pos)
    assert [r.pos for r in by_pos] == list(range(1, 1016))
    assert [r.k for r in by_pos] == [0] * 10 + [1] * 1000 + [2] * 5
