"""Streaming file ingestion into a store, publishing one version per non-empty micro-batch."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from costloom.errors import PublishConflictError
from costloom.sources.store import Draft, Source, TableStore
from costloom.sources.tables import FILES_PER_BATCH, open_source, stream_table
from costloom.sources.workspace import WrittenTable, materialize, short_lived_tables


@dataclass(frozen=True)
class Feed:
    """The input location, target store and trigger settings of a streaming job.

    Without an `interval` such as "1 minute", the job processes all available files and then stops. Static
    tables are read once from `static_location`, which defaults to `location`.
    """

    location: str
    store: TableStore
    interval: str | None = None
    files_per_delivery: int = FILES_PER_BATCH
    static_location: str | None = None

    def static_tables(self) -> Source:
        return open_source(self.store.spark, self.static_location or self.location)

    def stream(self, table_name: str) -> DataFrame:
        return stream_table(
            self.store.spark, self.location, table_name, self.files_per_delivery
        )

    def start(
        self,
        name: str,
        df: DataFrame,
        merge_fn: Callable[[Draft, WrittenTable], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Run `merge_fn` as a job on each micro-batch. The stream's checkpoint is kept in the store under `name`."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            # Materialize the batch so it is computed only once. Read it back through the store's session so the
            # merge uses adaptive query execution, which the streaming session may disable.
            with short_lived_tables(self.store.spark):
                batch = replace(materialize(batch_df), spark=self.store.spark)
                # If another job publishes concurrently, retry the merge on top of its version.
                while batch.count:
                    with suppress(PublishConflictError):
                        self.store.run(lambda draft: merge_fn(draft, batch))
                        return

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", self.store.folder.path(f"_streams/{name}"))
            .trigger(**trigger)
            .start()
        )
