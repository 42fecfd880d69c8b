"""Streaming jobs for raw price lines and daily price bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.functions.statistics import sample_std
from salesmart.market.formats import parse_landed_prices
from salesmart.market.monthly import mean_aggregates, monthly_bars
from salesmart.operators.latest import deduplicate_by_max
from salesmart.streaming.job import UpsertJob, StreamJob


class PriceIngest(StreamJob):
    """Ingests landed price lines exactly once. Lines without a trade date are quarantined in the same commit.

    Rows are written to ``<folder>/rows`` by Spark's file sink, whose metadata log makes batch replays idempotent.
    """

    def __init__(self, lines_df: DataFrame, folder: str | None = None):
        parsed_df = parse_landed_prices(lines_df).withColumns(
            {
                "line_text": F.expr("if(trade_date IS NULL, line_text, NULL)"),
                "outcome": F.expr("if(trade_date IS NULL, 'rejected', 'accepted')"),
            }
        )
        super().__init__(parsed_df, folder)
        self._rows = self._folder / "rows"

    def _writer(self) -> DataStreamWriter:
        return (
            self._stream.writeStream.format("parquet")
            .option("path", self._rows.path)
            .partitionBy("outcome")
        )

    def _stored(self, outcome: str) -> DataFrame:
        return (
            self._spark.read.schema(self._stream.schema)
            .parquet(self._rows.path)
            .filter(F.col("outcome") == outcome)
        )

    def result(self) -> DataFrame:
        return self._stored("accepted").drop("line_text", "outcome")

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines."""
        return self._stored("rejected").select("file_name", "line_no", "line_text")


class MonthlyStatistics(UpsertJob):
    """Maintains the bar count, averages and price volatility per symbol and month.

    Spark's state store holds the running moments, one row per symbol and month. Each micro-batch
    upserts the months it changed, keeping the row with the highest batch ID.
    """

    def __init__(self, prices_df: DataFrame, folder: str | None = None):
        volatility = sample_std("close_price").alias("close_price_volatility")
        grouped_bars = monthly_bars(prices_df.filter("trade_date IS NOT NULL")).groupBy(
            "symbol", "last_day"
        )
        statistics_df = grouped_bars.agg(
            F.count("*").alias("price_rows"), *mean_aggregates(), volatility
        )
        super().__init__(statistics_df, F.unix_date("last_day"), folder)

    def _prepare(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))

    def _merge(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_max(df, ["symbol", "last_day"], ["batch_id"])

    def result(self) -> DataFrame:
        return super().result().drop("batch_id")


class LatestChanges(UpsertJob):
    """Tracks each symbol's two latest trade dates with a price, and the price change between them.

    An older date can never re-enter the latest two, so the result table is the only state required.
    """

    def __init__(self, prices_df: DataFrame, folder: str | None = None):
        super().__init__(
            prices_df.select("symbol", "trade_date", "adj_close"),
            F.ascii("symbol"),
            folder,
        )

    def _prepare(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return _get_last_two_priced_days(batch_df)

    def _merge(self, df: DataFrame) -> DataFrame:
        unpivot_sql = "stack(2, last_date, last_price, previous_date, previous_price) AS (trade_date, adj_close)"
        return _get_last_two_priced_days(df.selectExpr("symbol", unpivot_sql))


def _get_last_two_priced_days(bars_df: DataFrame) -> DataFrame:
    latest_first_window = Window.partitionBy("symbol").orderBy(F.desc("last_date"))
    return (
        bars_df.dropna(subset=["trade_date", "adj_close"])
        .groupBy("symbol", F.col("trade_date").alias("last_date"))
        .agg(F.max("adj_close").alias("last_price"))
        .withColumns(
            {
                "previous_date": F.lead("last_date").over(latest_first_window),
                "previous_price": F.lead("last_price").over(latest_first_window),
                "recency": F.row_number().over(latest_first_window),
            }
        )
        .filter("recency = 1")
        .selectExpr("* EXCEPT (recency)", "last_price - previous_price AS price_change")
    )
