"""Start streaming queries and await their termination."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lotwise.session import session_defaults
from lotwise.sources.keyed_table import KeyedTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# State never expires, so store it on disk in RocksDB. Changelog checkpointing uploads only each
# batch's changes, and disabling row count tracking avoids a read before every write.
_STATE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = Lock()


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries, checkpointing each to ``<checkpoint_dir>/<name>``.

    With a trigger ``interval`` such as '1 minute', queries run until stopped. Without one, they
    process all available data and then stop.
    """

    checkpoint_dir: str
    interval: str | None = None

    def append(self, name: str, df: DataFrame, path: str) -> StreamingQuery:
        """Append each row to the Parquet table at ``path`` exactly once."""
        return self._start(
            name, df, df.writeStream.format("parquet").option("path", path)
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        table: KeyedTable,
        delete_when: Column | None = None,
    ) -> StreamingQuery:
        """Sync ``table`` with a streaming aggregate by upserting each micro-batch's changes."""
        return self.each_batch(
            name, df, lambda batch_df, _: table.upsert(batch_df, delete_when)
        )

    def each_batch(
        self, name: str, df: DataFrame, handler: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch's new or updated rows and its batch ID."""
        return self._start(
            name, df, df.writeStream.outputMode("update").foreachBatch(handler)
        )

    def _start(
        self, name: str, df: DataFrame, writer: DataStreamWriter
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{self.checkpoint_dir}/{name}"
        # A query copies the session config when it starts.
        with _start_lock, session_defaults(df.sparkSession, _STATE_DEFAULTS):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
