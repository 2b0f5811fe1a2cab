"""Sources, sinks and triggers for running streaming jobs over file-based input tables."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dialbook.operators.sizing import repartition_small_input
from dialbook.scratch import scratch_scope
from dialbook.sources.folders import resolve_hadoop_path
from dialbook.sources.warehouse import Warehouse
from dialbook.tables import INPUT_SCHEMAS


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream.

    By default the stream processes all available files and stops. Setting ``every`` to a
    processing-time interval, such as ``"1 minute"``, keeps it running.
    """

    files_per_batch: int = 1000
    every: str | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class Sink:
    """One output of a streaming job. ``name`` identifies its checkpoint in the destination.

    ``write`` receives each micro-batch and a label that is stable across replays after a failure.
    Passing the label to the warehouse as an idempotency key gives exactly-once writes. State only
    advances when a batch is consumed, so a stateful sink must consume replayed batches too.
    """

    name: str
    rows: DataFrame
    write: Callable[[DataFrame, str], object]
    mode: str = "append"


@dataclass(frozen=True)
class StreamSource:
    """Reads a warehouse's input tables as streams and runs streaming queries over them."""

    warehouse: Warehouse
    pace: Pace = AVAILABLE_NOW

    def read(self, table: str) -> DataFrame:
        """Read an input table as a stream, using its declared schema."""
        spark = self.warehouse.spark
        path = self.warehouse.source_path(table)
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        if file_system.isFile(hadoop_path):
            # Spark's file source accepts a directory or a glob pattern, but not a single file.
            parent_dir, _, file_name = path.rpartition("/")
            path = f"{parent_dir}/{{{file_name}}}"
        # The default maxFileAge would skip late files that are a week older than the newest one.
        options = {
            "maxFilesPerTrigger": self.pace.files_per_batch,
            "maxFileAge": "36500d",
        }
        return (
            spark.readStream.schema(INPUT_SCHEMAS[table])
            .options(**options)
            .parquet(path)
        )

    def read_spread(self, table: str) -> DataFrame:
        """Stream a table with expensive rows, repartitioning a small backlog to use all cores."""
        if self.pace.every:
            return self.read(table)
        reader = self.warehouse.spark.read.schema(INPUT_SCHEMAS[table])
        return repartition_small_input(
            self.read(table), reader.parquet(self.warehouse.source_path(table))
        )

    def appending(self, table: str, df: DataFrame) -> Sink:
        """Create a sink that appends the rows of a stateless stream to a table."""
        return Sink(table, df, partial(self.warehouse.append, table))

    def amending(
        self,
        table: str,
        aggregates: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Sink:
        """Create an idempotent sink that upserts the aggregates updated by each micro-batch."""

        def upsert_batch(updates: DataFrame, _label: str) -> None:
            self.warehouse.amend(table, transform(updates))

        return Sink(table, aggregates, upsert_batch, mode="update")

    def run(self, *sinks: Sink) -> None:
        """Run the sinks concurrently until all terminate. If one fails, the others are stopped."""
        with ExitStack() as cleanup:
            active_queries = []
            for sink in sinks:
                active_queries.append(self._start(sink))
                cleanup.callback(active_queries[-1].stop)
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]

    def output(self, table: str, schema: StructType | str) -> DataFrame:
        """Read a sink's table, or return an empty DataFrame with ``schema`` if it does not exist."""
        if self.warehouse.exists(table):
            return self.warehouse.read(table)
        return self.warehouse.spark.createDataFrame([], schema)

    def _start(self, sink: Sink) -> StreamingQuery:
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # A new checkpoint restarts batch IDs at 0, so its batches would look already written.
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if not self.warehouse.claim(sink.name, query_id):
                raise RuntimeError(
                    f"{self.warehouse.destination} was fed under another checkpoint of "
                    f"{sink.name}; restore that checkpoint, or use a new destination"
                )
            with scratch_scope(self.warehouse.spark):
                sink.write(batch, f"{sink.name}-{batch_id}")

        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        return (
            sink.rows.writeStream.outputMode(sink.mode)
            .option(
                "checkpointLocation", self.warehouse.folder(f"_checkpoints/{sink.name}")
            )
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )
