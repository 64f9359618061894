"""File stream readers and helpers for starting checkpointed streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tripflow.session import derive_session, bind_to_session
from tripflow.sources.filesystem import join_path, is_file
from tripflow.sources.lines import with_split_metadata
from tripflow.sources.versioned import VersionedTable

BatchWriter = Callable[[DataFrame, int], None]

# Cap the micro-batch size so that stopping partway through a large backlog does not lose all progress.
_MAX_BYTES_PER_BATCH = 512 << 30
# Lower bound on the core count, since a cluster that is still starting up underreports its cores.
_SMALL_CLUSTER_CORES = 8


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``path``, with at most ``files_per_batch`` files per micro-batch."""
    if is_file(spark, path):
        # The file source requires a directory or a glob, so wrap a single file name in a brace glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return _build_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the text files under ``path``, with the columns from ``with_split_metadata``."""
    return with_split_metadata(
        _build_stream_reader(spark, files_per_batch).text(path), path
    )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark ignores new files that are over a week older than the latest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", _MAX_BYTES_PER_BATCH)


def start(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    output_dir: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``write_batch``.

    ``every`` is the trigger interval, such as ``"1 minute"``. If unset, the query processes all
    available data and stops. The checkpoint is stored in ``_checkpoint`` under ``output_dir``.
    On restart Spark may replay the last batch with the same rows and batch ID, so ``write_batch``
    must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", join_path(output_dir, "_checkpoint")
    ).start()


def start_overwrite_query(
    agg_df: DataFrame, table: VersionedTable, output_dir: str, every: str | None
) -> StreamingQuery:
    """Overwrite ``table`` with the full result of a small streaming aggregate after each batch."""
    agg_df = _with_state_partitions(agg_df, at_most=2)
    return start(
        agg_df,
        lambda batch_df, _: table.replace(batch_df),
        output_dir,
        every,
        "complete",
    )


def start_upsert_query(
    agg_df: DataFrame,
    table: VersionedTable,
    keys: Sequence[str],
    output_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregate after each batch. Keys must not be null."""

    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.join(updates_df, list(keys), "left_anti").unionByName(
            updates_df
        )

    agg_df = _with_state_partitions(agg_df, at_most=256)
    return start(
        agg_df,
        lambda batch_df, _: table.merge(batch_df, upsert),
        output_dir,
        every,
        "update",
    )


def _with_state_partitions(agg_df: DataFrame, at_most: int) -> DataFrame:
    """Set the number of state partitions from the core count, capped at ``at_most``.

    The cap should reflect key cardinality rather than trip volume. A query keeps one state store
    per shuffle partition of the session it first starts in, and writes a file for each in every batch.
    """
    spark = agg_df.sparkSession
    num_partitions = min(
        at_most, max(spark.sparkContext.defaultParallelism, _SMALL_CLUSTER_CORES)
    )
    return bind_to_session(
        agg_df, derive_session(spark, {"spark.sql.shuffle.partitions": num_partitions})
    )
