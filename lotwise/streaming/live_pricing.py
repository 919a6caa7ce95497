"""Retrain on streaming listing updates while serving quotes from the live model version."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from lotwise.jobs.merge import ListingStore
from lotwise.listings.serving import to_serving_schema
from lotwise.models.features import build_examples, select_test_rows, select_train_rows
from lotwise.models.forest import fit_forest
from lotwise.models.metrics import measure_rmse
from lotwise.quoting.lookup import QuoteService, select_car_per_mileage
from lotwise.quoting.requests import checked_requests
from lotwise.scratch import temporary_scratch
from lotwise.session import run_actions_concurrently
from lotwise.sources.filesystem import VersionLog
from lotwise.sources.tables import write_table
from lotwise.streaming.quotes import QUOTE_SCHEMA, BatchLog
from lotwise.streaming.runner import StreamRunner

log = logging.getLogger(__name__)

_NO_BATCH_ID = -1


class LivePricing:
    """Manages listings, published versions and quotes under one root directory.

    A version consists of a model and the serving table it scored. It is built in its own directory
    and published atomically, so requests never see a partially written version. The retraining and
    quoting streams share only the root directory and may run in different applications.

    Versions rotate through ``kept_versions`` directories, so old versions don't accumulate.
    """

    def __init__(self, spark: SparkSession, folder: str, kept_versions: int = 3):
        if kept_versions < 2:
            raise ValueError(
                "the next version needs a folder beside that of the live one"
            )
        self._spark = spark
        self._folder = folder
        self._kept_versions = kept_versions
        self._versions = VersionLog(spark, folder)
        self.store = ListingStore(spark, folder)
        self.quotes = BatchLog(
            spark, f"{folder}/quotes", f"{QUOTE_SCHEMA}, version int, test_rmse double"
        )

    def live_version(self) -> dict | None:
        """Return the live version's record, including ``version``, ``folder`` and ``test_rmse``."""
        return self._versions.latest()

    def start_from(self, cleaned_df: DataFrame) -> None:
        """Publish version 1 from a full export, unless a version is already live."""
        if self.live_version() is None:
            self.store.start_from(cleaned_df)
            self._publish(_NO_BATCH_ID)

    def start_retraining(
        self, updates_df: DataFrame, runner: StreamRunner
    ) -> StreamingQuery:
        """Merge each micro-batch of updates, retrain on all listings and publish a new version."""
        return runner.each_batch("retraining", updates_df, self._retrain)

    def start_answering(
        self, requests_df: DataFrame, runner: StreamRunner
    ) -> StreamingQuery:
        """Quote each request once, recording the version that served it."""
        if self.live_version() is None:
            raise ValueError("no version has been published yet")
        return runner.each_batch(
            "answering", checked_requests(requests_df), self._answer
        )

    def _retrain(self, updates_df: DataFrame, batch_id: int) -> None:
        live = self.live_version()
        if live is None or live["batch"] != batch_id:
            with temporary_scratch(self._spark):
                self.store.merge(
                    updates_df, f"{self._folder}/rejected_updates/batch={batch_id}"
                )
                self._publish(batch_id)

    def _publish(self, batch_id: int) -> None:
        live = self.live_version()
        listings_df = self.store.listings.read()
        model = fit_forest(select_train_rows(build_examples(listings_df)))
        if live and not model.is_trained:
            log.error(
                "there is nothing to learn from, so version %d stays live",
                live["version"],
            )
            return
        slot = (live.get("turn", -1) + 1) % self._kept_versions if live else 0
        relative_path = f"versions/{slot}"
        folder = f"{self._folder}/{relative_path}"

        def write_serving_tables() -> None:
            # VINs are unique in the store, so only a null VIN could violate the primary key.
            cars_df = to_serving_schema(
                model.predict(listings_df.filter(isnotnull("vin")))
            )
            write_table(
                select_car_per_mileage(write_table(cars_df, f"{folder}/cars")),
                f"{folder}/answering",
            )

        test_rmse, *_ = run_actions_concurrently(
            self._spark,
            lambda: measure_rmse(
                model.predict(select_test_rows(build_examples(listings_df)))
            ),
            lambda: model.is_trained and model.save(f"{folder}/model"),
            write_serving_tables,
        )
        record = {
            "folder": relative_path,
            "turn": slot,
            "batch": batch_id,
            "test_rmse": test_rmse,
        }
        log.info("version %d is live", self._versions.append(record, live)["version"])

    def _answer(self, requests_df: DataFrame, batch_id: int) -> None:
        live = self.live_version()
        lookup_df = self._spark.read.parquet(
            f"{self._folder}/{live['folder']}/answering"
        )
        test_rmse = lit(live["test_rmse"]).cast("double")
        version_columns = {"version": lit(live["version"]), "test_rmse": test_rmse}
        with temporary_scratch(self._spark):
            quotes_df = QuoteService(lookup_df).quote(requests_df)
            self.quotes.write(quotes_df.withColumns(version_columns), batch_id)
