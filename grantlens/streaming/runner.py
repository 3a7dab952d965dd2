"""Open streaming sources and run streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from grantlens.distributed.files import Location
from grantlens.distributed.sizing import small_file_splits
from grantlens.distributed.staging import create_scratch_dir
from grantlens.sources.schemas import Table
from grantlens.sources.tables import stream_raw
from grantlens.streaming.tables import AppendTable, StreamTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limit for a streaming query.

    Attributes:
        every: Processing-time trigger interval, such as ``"10 minutes"``. If set, the job runs until
            stopped. If None, it processes all available data and returns.
        batch_bytes: Maximum input bytes per feed per micro-batch. A batch includes at least one file.
    """

    every: str | None = None
    batch_bytes: int = 256 * 1024**3


AVAILABLE_NOW = TriggerConfig()


class StreamRun:
    """Execution context for a streaming job: its input directory, output directory and trigger."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        pace: TriggerConfig,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = output_dir or create_scratch_dir(spark)
        self.pace = pace
        self._checkpoint = f"{self.output_dir}/_checkpoint"

    def follow(self, feed: Table) -> DataFrame:
        """Read the feed as a streaming DataFrame with its declared schema."""
        return stream_raw(self.spark, self.input_dir, feed, self.pace.batch_bytes)

    def open(self, table_spec: StreamTable) -> AppendTable:
        """Open the table in this job's output directory."""
        table = table_spec.open(self.spark, self.output_dir)
        # A new checkpoint restarts batch IDs at 0, so new batches would be skipped as already committed.
        if (
            table.next_batch() > 0
            and not Location(self.spark, self._checkpoint).exists()
        ):
            raise FileNotFoundError(
                f"{self._checkpoint} is gone; start again in a new output folder"
            )
        return table

    def consume(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call `batch_handler` with each micro-batch and its ID. The last batch may be replayed after a restart."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query has its own SparkSession. Timestamp predicate pushdown requires this encoding.
            batch_df.sparkSession.conf.set(
                "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
            )
            batch_handler(batch_df, batch_id)

        trigger_interval = self.pace.every
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", self._checkpoint)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        with small_file_splits(self.spark):
            query = writer.start()
            try:
                query.awaitTermination()
            finally:
                query.stop()
