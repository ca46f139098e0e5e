"""The incremental processed table equals a full rebuild after every append,
including late rows that land inside a series and appends that stopped half-way."""

import datetime as dt

import pytest

from meteomart.plans import incremental
from meteomart.plans.incremental import IncrementalProcessor
from meteomart.plans.processing import processed_frame
from meteomart.schemas import WEATHER_SALES

LOADED = dt.datetime(2023, 6, 1)


def rows(series, days, bump=0):
    out = []
    for loc, store in series:
        for d in days:
            day = dt.date(2023, 1, 1) + dt.timedelta(days=d)
            out.append((loc, store, day, float(d % 9) + bump, float(d % 4), 10 + d + bump, LOADED))
    return out


def same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def stop_after(writes, write):
    done = []

    def limited(*args):
        if len(done) == writes:
            raise InterruptedError
        done.append(write(*args))

    return limited


def test_appends_and_late_rows(spark, tmp_path, monkeypatch):
    proc = IncrementalProcessor(spark, str(tmp_path / "h"), str(tmp_path / "p"))
    series = [("A", "S1"), ("A", "S2"), ("B", "S3")]
    batches = [
        rows(series, range(0, 40)),
        rows(series[:2], range(40, 60)),                  # appended at the end
        rows(series[2:], [5, 6, 380, 381], bump=1),       # late rows inside a series, next year
        [("B", "S3", None, 1.0, 0.0, 3, LOADED),          # an undated row sorts first
         ("A", "S1", dt.date(2023, 2, 1), 99.0, 0.0, 1, LOADED)],  # implausible, filtered
        rows(series[2:], [7, 382], bump=2),               # late again, after an earlier replacement
        rows(series[1:], [59, 381, 400]),                 # the last day loaded once more
        [],
    ]
    seen = []
    for number, batch in enumerate(batches):
        seen += batch
        new = spark.createDataFrame(batch, WEATHER_SALES)
        stop = number % 3
        with monkeypatch.context() as patch:  # stops before one of the three writes
            patch.setattr(incremental, "write_batch", stop_after(stop, incremental.write_batch))
            with pytest.raises(InterruptedError):
                proc.append(number, new)
        summary = proc.append(number, new).first()
        full = processed_frame(spark.createDataFrame(seen, WEATHER_SALES))
        same(proc.table(), full)
        assert summary.total_rows == full.count()


def test_an_append_at_the_end_reads_no_stored_rows(spark, tmp_path, monkeypatch):
    proc = IncrementalProcessor(spark, str(tmp_path / "h"), str(tmp_path / "p"))
    series = [("A", "S1")]
    proc.append(0, spark.createDataFrame(rows(series, range(30)), WEATHER_SALES))
    with monkeypatch.context() as patch:
        patch.setattr(proc, "_stored", lambda before: pytest.fail("read the stored rows"))
        patch.setattr(proc, "table", lambda: spark.createDataFrame([], "date date, temperature double, "
                                                                   "precipitation double, sales long"))
        proc.append(1, spark.createDataFrame(rows(series, [30]), WEATHER_SALES))
    same(proc.table(), processed_frame(spark.createDataFrame(rows(series, range(31)), WEATHER_SALES)))
