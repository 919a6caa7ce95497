"""Serve quotes for a stream of price requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotwise.quoting.lookup import QuoteService
from lotwise.quoting.requests import checked_requests
from lotwise.scratch import temporary_scratch
from lotwise.sources.filesystem import Location
from lotwise.sources.tables import create_small_df
from lotwise.streaming.runner import StreamRunner

QUOTE_SCHEMA = (
    "request_id bigint, status string, matched_vin string,"
    " predicted_price double, price_diff double"
)


class BatchLog:
    """A Parquet table partitioned by batch ID. A replayed batch overwrites its partition."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self._spark, self._path = spark, path
        self._empty = create_small_df(spark, [], columns)

    def write(self, df: DataFrame, batch_id: int) -> None:
        partition_path = f"{self._path}/batch={batch_id}"
        df.select(self._empty.columns).write.parquet(partition_path, mode="overwrite")

    def read(self) -> DataFrame:
        if not Location(self._spark, self._path).exists():
            return self._empty
        return (
            self._spark.read.schema(self._empty.schema)
            .parquet(self._path)
            .drop("batch")
        )


def start_quoting(
    requests_df: DataFrame,
    cars_df: DataFrame,
    quote_log: BatchLog,
    runner: StreamRunner,
) -> StreamingQuery:
    """Quote each request once from the current ``cars_df``, dropping duplicates however late."""
    quote_service = QuoteService(cars_df)

    def quote_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            quote_log.write(quote_service.quote(batch_df), batch_id)

    return runner.each_batch("quotes", checked_requests(requests_df), quote_batch)
