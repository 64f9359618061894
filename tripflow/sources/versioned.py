"""A versioned Parquet table with atomic commits, for jobs that merge into their previous output.

Spark cannot overwrite a folder that it is reading, and an interrupted overwrite loses the existing
rows. Instead, each write goes to a new folder, and a small JSON manifest then lists the folders in
the next version. Readers see either the old or the new version, never a mix. Only one writer is supported.
"""

import json
from collections import deque
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.functions.times import month_label, month_start
from tripflow.sources.filesystem import (
    OwnedFolder,
    join_path,
    exists,
    list_names,
    write_file_atomically,
    read_text,
)
from tripflow.sources.sinks import empty_table, repartition_for_write

_PARTITION_COLUMN = "table_part"
_DEFAULT_PARTITION = "all"
_RETAINED_VERSIONS = 3


@dataclass(frozen=True)
class _Version:
    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"


class VersionedTable:
    """A versioned Parquet table stored under ``root``.

    If ``by_month`` names a date or timestamp column, which must have no nulls, the table is partitioned
    by month, and a merge rewrites only the affected partitions. Folders written by this instance are
    deleted a few versions after they are superseded; those from earlier runs are listed but never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        by_month: str | None = None,
    ):
        self._spark = spark
        self._data = join_path(root, "data")
        self._versions = join_path(root, "versions")
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._by_month = by_month
        self._latest = 0
        self._written: list[OwnedFolder] = []
        self._recent: deque[_Version] = deque(maxlen=_RETAINED_VERSIONS)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current().number > 0

    def read(self) -> DataFrame:
        """Read the current version. The result is empty before the first write."""
        return self._read_folders(self._current().folders.values())

    def notes(self) -> dict:
        """Return the commit metadata of the current version, such as the batches it contains."""
        return self._current().notes

    def superseded_folders(self) -> list[str]:
        """List folders not referenced by the current version. They can be deleted while no job is using the table."""
        referenced = {path.split("/")[0] for path in self._current().folders.values()}
        return [
            join_path(self._data, name)
            for name in list_names(self._spark, self._data)
            if name not in referenced
        ]

    def replace(self, df: DataFrame, notes: dict | None = None) -> None:
        """Replace the entire table with ``df``."""
        self._commit(_Version(self._current().number + 1, self._write(df), notes or {}))

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        notes: dict | None = None,
    ) -> None:
        """Replace the partitions affected by ``updates_df`` with ``merge_fn(their existing rows, updates_df)``.

        The merged rows must stay within those partitions. ``updates_df`` is computed only once.
        """
        current = self._current()
        if not current.folders:
            self.replace(merge_fn(self.read(), updates_df), notes)
            return
        updates_df.persist()
        try:
            affected = self._parts_of(updates_df)
            existing_df = self._read_folders(
                [
                    folder
                    for partition, folder in current.folders.items()
                    if partition in affected
                ]
            )
            new_folders = self._write(merge_fn(existing_df, updates_df))
        finally:
            updates_df.unpersist()
        unchanged_folders = {
            partition: folder
            for partition, folder in current.folders.items()
            if partition not in affected
        }
        self._commit(
            _Version(current.number + 1, unchanged_folders | new_folders, notes or {})
        )

    def _current(self) -> _Version:
        """Return the latest version. Streams accumulate many manifests, so list them once, then probe for newer ones."""
        if not self._latest:
            names = list_names(self._spark, self._versions)
            self._latest = max(
                (int(name.removesuffix(".json")) for name in names), default=0
            )
        while exists(
            self._spark, join_path(self._versions, _version_file_name(self._latest + 1))
        ):
            self._latest += 1
        if not self._latest:
            return _Version()
        return _Version(
            **json.loads(
                read_text(
                    self._spark,
                    join_path(self._versions, _version_file_name(self._latest)),
                )
            )
        )

    def _parts_of(self, df: DataFrame) -> set[str]:
        if self._by_month is None:
            return {_DEFAULT_PARTITION}
        months = df.select(month_start(self._by_month).alias("month")).distinct()
        return {label for (label,) in months.select(month_label("month")).collect()}

    def _read_folders(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return empty_table(self._spark, self._schema)
        paths = [join_path(self._data, folder) for folder in folders]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame) -> dict[str, str]:
        folder = OwnedFolder(self._spark, self._data, "rows")
        self._written.append(folder)
        df = df.select(
            *[F.col(column.name).cast(column.dataType) for column in self._schema]
        )
        if self._by_month is None:
            df.write.mode("append").parquet(folder.path)
            return {_DEFAULT_PARTITION: folder.name}
        output_df = df.withColumn(_PARTITION_COLUMN, month_label(self._by_month))
        repartition_for_write(output_df, [_PARTITION_COLUMN]).write.mode(
            "append"
        ).parquet(folder.path, partitionBy=_PARTITION_COLUMN)
        names = list_names(self._spark, folder.path)
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): join_path(folder.name, name)
            for name in names
        }

    def _commit(self, version: _Version) -> None:
        write_file_atomically(
            self._spark,
            self._versions,
            _version_file_name(version.number),
            json.dumps(asdict(version)).encode(),
        )
        self._recent.append(version)
        referenced = {
            path.split("/")[0]
            for retained in self._recent
            for path in retained.folders.values()
        }
        for folder in [
            folder for folder in self._written if folder.name not in referenced
        ]:
            folder.remove()
            self._written.remove(folder)
