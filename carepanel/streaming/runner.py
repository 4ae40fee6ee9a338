"""Helpers for reading an input table as a stream and processing its micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carepanel.session import scratch_scope
from carepanel.sources.filesystem import StoragePath
from carepanel.sources.tables import INPUT_SCHEMAS

# Process a backlog in micro-batches of about this size, so that only one batch is reprocessed after a failure.
BATCH_BYTES = 64 << 30


def read_input_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<name>.parquet`` as a file stream with the table's declared schema."""
    rate_limit = (
        ("maxBytesPerTrigger", BATCH_BYTES)
        if files_per_batch is None
        else ("maxFilesPerTrigger", files_per_batch)
    )
    # The braces make the path a glob, the only form in which a file source also accepts a single file.
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .option(*rate_limit)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def start_stream(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame], None],
    checkpoint: StoragePath,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes new and updated rows to ``apply_batch``.

    Triggers every ``interval`` if given; otherwise processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            apply_batch(batch_df)

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint.uri
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()
