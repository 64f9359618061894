"""Scratch storage for an operator's intermediate tables, kept in the shared folder to survive executor loss."""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.joins import (
    broadcast_limit,
    join_on,
    measure_bytes,
    skewed_join,
)
from tripflow.session import derive_session, bind_to_session
from tripflow.sources.filesystem import OwnedFolder, join_path
from tripflow.sources.workspace import get_shared_folder

# Kept low because a plan may contain several broadcasts, each a few times larger in memory than measured.
_BROADCAST_BYTES = 16 << 20
_WRITER_SETTINGS = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20,
    "spark.sql.parquet.compression.codec": "zstd",
}


def create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that passes large rows to Python in small Arrow batches and compresses output with zstd."""
    return bind_to_session(df, derive_session(df.sparkSession, _WRITER_SETTINGS)).write


class Scratch:
    """A folder of intermediate tables, deleted on leaving a ``with`` block or otherwise on application exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._writer = derive_session(spark, _WRITER_SETTINGS)
        self._folder = OwnedFolder(spark, get_shared_folder(spark), f"tripflow-{label}")
        self._folder.remove_on_exit()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        """Return a unique path in the scratch folder."""
        return join_path(self._folder.path, uuid.uuid4().hex)

    def write(self, df: DataFrame, path: str) -> None:
        """Append a DataFrame to the Parquet dataset at ``path``."""
        bind_to_session(df, self._writer).write.mode("append").parquet(path)

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to Parquet and read it back, truncating its lineage."""
        path = self.new_path()
        self.write(df, path)
        return self._spark.read.schema(df.schema).parquet(path)

    def join(
        self,
        df: DataFrame,
        summary_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        null_safe: bool = False,
        counted_in: str | None = None,
    ) -> DataFrame:
        """Join a summary with a flat schema, using a broadcast if it is small enough and ``skewed_join`` otherwise."""
        summary_df = self.stage(summary_df)
        if self._is_small(summary_df):
            return join_on(df, F.broadcast(summary_df), keys, how, null_safe)
        return skewed_join(df, summary_df, keys, how, null_safe, counted_in)

    def fetch(
        self, df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Semi-join a table of large rows with ``lookup_df`` on ``keys``. Hash collisions may cause false positives.

        The first key identifies a row's source file. If the lookup is too large for one broadcast, the files
        are partitioned across several passes, so each file is still read once and need not be shuffled.
        """
        lookup_df = self.stage(lookup_df.withColumn("wanted_hash", F.xxhash64(*keys)))
        size = measure_bytes(lookup_df.select("wanted_hash"))
        limit = self._broadcast_limit()
        # Hash partitioning of files is uneven, so target half the broadcast limit per pass on average.
        num_passes = (
            min(math.ceil(2 * size / limit), len(df.inputFiles()))
            if 0 < limit < size
            else 1
        )
        if num_passes <= 1:
            return self._sift(df, lookup_df, keys)
        path = self.new_path()
        for pass_index in range(num_passes):
            in_pass = F.pmod(F.xxhash64(keys[0]), F.lit(num_passes)) == pass_index
            self.write(
                self._sift(df.filter(in_pass), lookup_df.filter(in_pass), keys), path
            )
        return self._spark.read.schema(df.schema).parquet(path)

    def _sift(
        self, df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        key_hashes = lookup_df.select("wanted_hash")
        if self._is_small(key_hashes):
            return df.join(
                F.broadcast(key_hashes),
                F.xxhash64(*keys) == F.col("wanted_hash"),
                "left_semi",
            )
        return df.join(lookup_df, list(keys), "left_semi")

    def _is_small(self, df: DataFrame) -> bool:
        return measure_bytes(df) <= self._broadcast_limit()

    def _broadcast_limit(self) -> int:
        return min(_BROADCAST_BYTES, broadcast_limit(self._spark))
