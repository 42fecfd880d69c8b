"""Price history storage with incremental upserts."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start
from salesmart.market.formats import PRICE_CELLS
from salesmart.operators.latest import deduplicate_by_max
from salesmart.session import run_concurrently
from salesmart.sinks.folders import HadoopFolder
from salesmart.sinks.monthly import MONTH_PARTITION_COLUMN, write_months
from salesmart.sinks.workspace import checkpoint, store
from salesmart.sources.tables import SCHEMAS

KEY_COLUMNS = ("symbol", "trade_date")
VALUE_COLUMNS = tuple(column for column in PRICE_CELLS if column not in KEY_COLUMNS)

_STORED_SCHEMA = f"{SCHEMAS['daily_prices']}, {MONTH_PARTITION_COLUMN} date"


class PriceHistory:
    """A Parquet dataset in ``<folder>/bars`` with one bar per symbol and date, partitioned by month.

    A merge rewrites only the affected partitions. It first stages them in full under
    ``<folder>/merges``, so a failure during the commit loses no data: the next merge completes
    the interrupted commit before it starts. Rows with a null date are quarantined in ``<folder>/undated``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        root = HadoopFolder(spark, folder)
        self._bars = root / "bars"
        self._merges = root / "merges"
        self._undated = root / "undated"

    def read(self) -> DataFrame:
        """Read the stored bars, including the month partition column."""
        return self._spark.read.schema(_STORED_SCHEMA).parquet(self._bars.path)

    def undated(self) -> DataFrame:
        """Read the distinct null-date rows quarantined by ``seed`` and ``merge``."""
        reader = self._spark.read.schema(SCHEMAS["daily_prices"])
        return reader.parquet(self._undated.path, recursiveFileLookup=True).distinct()

    def seed(self, prices: DataFrame) -> None:
        """Run the initial load, taking each column's maximum for duplicate keys. No-op if already seeded."""
        seed_dir = self._merges.version(0)
        if seed_dir.is_complete():
            return
        daily_bars = (
            prices.filter("trade_date IS NOT NULL")
            .groupBy(*KEY_COLUMNS)
            .agg(*(F.max(c).alias(c) for c in VALUE_COLUMNS))
        )
        run_concurrently(
            self._spark,
            lambda: write_months(
                daily_bars.withColumn(
                    MONTH_PARTITION_COLUMN, month_start("trade_date")
                ),
                self._bars.path,
            ),
            lambda: self._set_aside(prices, seed_dir),
        )
        seed_dir.mark_complete()

    def merge(self, updates: DataFrame) -> DataFrame:
        """Upsert bars. For duplicate keys, keep the row with the highest ``line_no``, including its nulls.

        Returns the full history with each row's ``merge_action``: inserted, updated or kept.
        """
        self._finish_interrupted_merge()
        version_dir = self._merges.next_version()
        updates = checkpoint(updates.select(*KEY_COLUMNS, "line_no", *VALUE_COLUMNS))
        valid_updates = updates.filter("trade_date IS NOT NULL")
        months: list[datetime.date] = valid_updates.agg(
            F.collect_set(month_start("trade_date"))
        ).first()[0]
        merged = _upsert(
            self.read().filter(F.col(MONTH_PARTITION_COLUMN).isin(months)),
            deduplicate_by_max(valid_updates, KEY_COLUMNS, ["line_no"]),
        )
        self._set_aside(updates, version_dir)
        staged = store(merged, (version_dir / "staged").path)
        self._swap_in(version_dir)
        unchanged = (
            self.read()
            .filter(~F.col(MONTH_PARTITION_COLUMN).isin(months))
            .withColumn("merge_action", F.lit("kept"))
        )
        return staged.unionByName(unchanged).drop(MONTH_PARTITION_COLUMN)

    def _set_aside(self, prices: DataFrame, version_dir: HadoopFolder) -> None:
        undated = prices.filter("trade_date IS NULL").select(
            *KEY_COLUMNS, *VALUE_COLUMNS
        )
        undated.write.parquet((self._undated / version_dir.name).path, mode="overwrite")

    def _swap_in(self, version_dir: HadoopFolder) -> None:
        write_months(
            self._spark.read.schema(_STORED_SCHEMA).parquet(
                (version_dir / "staged").path
            ),
            self._bars.path,
        )
        version_dir.mark_complete()

    def _finish_interrupted_merge(self) -> None:
        self._bars.create()
        latest_dir = self._merges.version(
            max(self._merges.version_numbers(), default=0)
        )
        if (latest_dir / "staged").is_complete() and not latest_dir.is_complete():
            self._swap_in(latest_dir)


def _upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*KEY_COLUMNS, F.struct(*VALUE_COLUMNS).alias(alias))

    return (
        pack_values(existing, "old")
        .join(pack_values(updates, "new"), list(KEY_COLUMNS), "full")
        .selectExpr(
            *KEY_COLUMNS,
            *(f"coalesce(new, old).{column} AS {column}" for column in VALUE_COLUMNS),
            "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action",
        )
        .withColumn(MONTH_PARTITION_COLUMN, month_start("trade_date"))
    )
