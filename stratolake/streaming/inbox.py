"""File-based streaming source that reads from a landing folder."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stratolake.sources.days import Delivery
from stratolake.sources.locations import Location
from stratolake.sources.table import Table, Tags


@dataclass(frozen=True)
class MicroBatch(Delivery):
    """The rows of one micro-batch, identified by a name that is stable across retries."""

    name: str

    @property
    def tags(self) -> Tags:
        """Commit tags that attribute a write to this batch."""
        return {"batch": self.name}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch was already committed to ``table`` before a restart."""
        return table.version().tags == self.tags


Sink = Callable[[MicroBatch], None]


@dataclass(frozen=True)
class FileStreamSource:
    """Streams Parquet files with an explicit schema, discovered recursively under ``folder``.

    ``checkpoint`` tracks which files have been processed. It is specific to one sink and its tables.
    """

    folder: Location
    checkpoint: Location
    schema: StructType
    files_per_batch: int = 1000

    def follow(self, sink: Sink, every: str = "1 minute") -> StreamingQuery:
        """Stream new files into ``sink`` until the returned query is stopped."""
        return self._writer(sink).trigger(processingTime=every).start()

    def drain(self, sink: Sink) -> None:
        """Stream all files that have arrived since the last run into ``sink``, then stop."""
        self._writer(sink).trigger(availableNow=True).start().awaitTermination()

    def _writer(self, sink: Sink) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch ids reset with a new checkpoint, but the query id changes too, so names stay unique.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            sink(MicroBatch(batch_df, f"{query_id}#{batch_id}"))

        reader = self.folder.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge="36500d",
        )
        writer = reader.parquet(str(self.folder)).writeStream
        return writer.option("checkpointLocation", str(self.checkpoint)).foreachBatch(
            process_batch
        )


def replay(
    df: DataFrame, sink: Sink, workspace: Location, num_deliveries: int = 3
) -> None:
    """Stream a static table into ``sink``, simulating out-of-order arrival and restarts.

    Rows are randomly split into ``num_deliveries`` groups of files. The stream stops after each
    group is processed and resumes from its checkpoint for the next.
    """
    staging_dir = workspace / "pending"
    assigned_df = df.withColumn("delivery", F.floor(F.rand(seed=1) * num_deliveries))
    assigned_df.write.partitionBy("delivery").parquet(str(staging_dir))

    source = FileStreamSource(
        (workspace / "inbox").make_folder(), workspace / "checkpoint", df.schema
    )
    partition_names = staging_dir.names()
    for index, name in enumerate(partition_names):
        (staging_dir / name).rename_to(source.folder / str(index))
        source.drain(sink)
    if not partition_names:
        sink(MicroBatch(df, "empty"))
