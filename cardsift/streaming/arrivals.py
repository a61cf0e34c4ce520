"""File stream helpers for reading a landing directory and replaying a stored table as a stream."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cardsift.sources import files

# A streaming job builds a writer from a streaming DataFrame. The caller sets the trigger and starts the query.
StreamJob = Callable[[DataFrame], DataStreamWriter]


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in a landing directory, regardless of file age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay_table(
    spark: SparkSession,
    path: str,
    job: StreamJob,
    work_dir: str,
    runs: int = 2,
    batches_per_run: int = 2,
) -> None:
    """Replay a Parquet table through a streaming job in chunks, to backfill its output or test restart recovery.

    The job stops after each chunk and resumes from its checkpoint. Rows are assigned to chunks round-robin by row index
    within each file, so duplicates and versions of a transaction can arrive in separate batches and out of order.
    """
    source_df = spark.read.parquet(path)
    landing_dir = f"{work_dir}/landing"
    rows_per_batch = math.ceil(source_df.count() / (runs * batches_per_run))
    for run_index in range(runs):
        existing_file_count = len(files.list_dir(spark, landing_dir, "part-"))
        chunk_df = source_df.filter(col("_metadata.row_index") % runs == run_index)
        chunk_df.write.mode("append").option(
            "maxRecordsPerFile", rows_per_batch
        ).parquet(landing_dir)
        new_file_count = (
            len(files.list_dir(spark, landing_dir, "part-")) - existing_file_count
        )
        stream_df = read_landing_stream(
            spark,
            landing_dir,
            source_df.schema,
            math.ceil(new_file_count / batches_per_run),
        )
        run_available_now(job(stream_df), f"{work_dir}/progress")
