"""The processed table kept current while the history grows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteomart.operators.analysis import validation_summary
from meteomart.operators.cleaning import outlier_filter
from meteomart.operators.features import LAG_ROWS, PROCESSED_COLUMNS, ROLLING_ROWS, add_features_in_blocks
from meteomart.plans.upsert import write_batch
from meteomart.schemas import PROCESSED_WEATHER_SALES, SERIES_KEYS, WEATHER_SALES
from meteomart.sources.tables import VersionedTable, table_exists

# Rows before a new one that its windows look at.
REACH = max(ROLLING_ROWS - 1, LAG_ROWS)
_CLEANED = ["location", "store", "date", "temperature", "precipitation", "sales"]
_PLACE = T.StructType([T.StructField("dated", T.BooleanType())]
                      + [PROCESSED_WEATHER_SALES[c] for c in ("date", "temperature", "precipitation", "sales")])
_BY_MONTH = [T.StructField("year_month", T.IntegerType()), T.StructField("batch", T.LongType())]


def _place() -> Column:
    """A row's place in its series as one comparable value: NULL dates first, then date, temperature,
    precipitation and sales."""
    return F.struct(F.col("date").isNotNull().alias("dated"), "date", "temperature", "precipitation", "sales")


def _last_rows(rows: DataFrame) -> DataFrame:
    """The last rows of each series that a later row can look back at.  Spark picks them in each task before the
    shuffle, so no task gets a whole series."""
    latest = Window.partitionBy(*SERIES_KEYS).orderBy(_place().desc())
    return rows.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") <= REACH).drop("_n")


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("year_month", F.year("date") * 100 + F.month("date"))


class IncrementalProcessor:
    """Keeps a processed table equal to a full rebuild while the history grows.

    New rows usually come after the end of their series.  Their windows then reach back at most seven rows, and
    these are kept in a small table of series ends, so such an append reads nothing of the history however
    long that is.  Rows that arrive late, inside a series, change the rows after them: that series is worked out
    again from its earliest new row on, and a note with that place voids what earlier batches stored from there.

    Appends are numbered with growing batch ids.  Each writes its history and processed rows by month under its
    id and leaves those of other batches alone, so an append that stopped anywhere can run again under its id.
    """

    def __init__(self, spark: SparkSession, history_path: str, processed_path: str):
        self.spark = spark
        self.history_path = history_path
        self._rows_path = f"{processed_path}/rows"
        self._voided_path = f"{processed_path}/voided"
        self._ends = VersionedTable(spark, f"{processed_path}/ends")

    def _read(self, path: str, schema: T.StructType, by: list[T.StructField]) -> DataFrame:
        schema = T.StructType([*schema.fields, *by])
        if not table_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _voided(self) -> DataFrame:
        """From which place on each late batch replaced a series."""
        series = [PROCESSED_WEATHER_SALES[k] for k in SERIES_KEYS]
        return self._read(self._voided_path, T.StructType([*series, T.StructField("start", _PLACE)]), _BY_MONTH[1:])

    def _stored(self, before: int | None = None) -> DataFrame:
        """The processed rows that no later batch replaced, of batches below ``before``."""
        rows, voided = self._read(self._rows_path, PROCESSED_WEATHER_SALES, _BY_MONTH), self._voided()
        if before is not None:
            rows, voided = rows.where(F.col("batch") < before), voided.where(F.col("batch") < before)
        later = voided.select(*[F.col(c).alias(f"_{c}") for c in (*SERIES_KEYS, "start", "batch")])
        same = [F.col(k) == F.col(f"_{k}") for k in SERIES_KEYS]
        replaced = (F.col("_batch") > F.col("batch")) & (_place() >= F.col("_start"))
        return rows.join(later, [*same, replaced], "left_anti").select(*PROCESSED_COLUMNS)

    def _ends_before(self, batch_id: int) -> DataFrame:
        try:
            return self._ends.read(before=batch_id)
        except FileNotFoundError:
            return self.spark.createDataFrame([], T.StructType([PROCESSED_WEATHER_SALES[c] for c in _CLEANED]))

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Append history rows, bring the processed table up to date, and return its validation summary."""
        if "loaded_at" not in rows.columns:
            rows = rows.withColumn("loaded_at", F.current_timestamp())
        write_batch(_with_month(rows.select(*WEATHER_SALES.fieldNames())), self.history_path, batch_id, "year_month")
        history = self._read(self.history_path, WEATHER_SALES, _BY_MONTH)
        new = outlier_filter(history.where(F.col("batch") == batch_id)).select(*_CLEANED)

        ends = self._ends_before(batch_id)
        last = ends.groupBy(*SERIES_KEYS).agg(F.max(_place()).alias("last"))
        late = (new.groupBy(*SERIES_KEYS).agg(F.min(_place()).alias("start")).join(last, list(SERIES_KEYS))
                .where("start < last").select(*SERIES_KEYS, "start"))
        write_batch(late, self._voided_path, batch_id)
        late = self._voided().where(F.col("batch") == batch_id).drop("batch")

        touched = new.select(*SERIES_KEYS).distinct()
        context = ends.join(touched, list(SERIES_KEYS), "left_semi")
        changed = new
        if not late.isEmpty():
            series = self._stored(batch_id).select(*_CLEANED).join(late, list(SERIES_KEYS))
            after = _place() >= F.col("start")
            changed = new.unionByName(series.where(after).drop("start"))
            context = (context.join(late, list(SERIES_KEYS), "left_anti")
                       .unionByName(_last_rows(series.where(~after).drop("start"))))
        both = context.withColumn("changed", F.lit(False)).unionByName(changed.withColumn("changed", F.lit(True)))
        processed = add_features_in_blocks(both, keep=["changed"]).where("changed").select(*PROCESSED_COLUMNS)
        write_batch(_with_month(processed), self._rows_path, batch_id, "year_month")
        self._ends.replace(_last_rows(ends.unionByName(new)), number=batch_id)
        return validation_summary(self.table())

    def table(self) -> DataFrame:
        return self._stored()
