"""Run this package's Arrow functions inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripflow.sources.filesystem import join_path, write_file_atomically
from tripflow.sources.workspace import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "tripflow-code.zip"
_SHIP_LOCK = threading.Lock()
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow record batches."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must ensure groups fit in memory."""
    _ship_package(df.sparkSession)
    return df.groupBy(key).applyInArrow(lambda group: func(group), schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of ``batches`` as dictionaries, converting them in small chunks."""
    for batch in batches:
        for offset in range(0, batch.num_rows, 256):
            yield from batch.slice(offset, 256).to_pylist()


def _ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors, unless it runs from an archive already shipped by ``--py-files``."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc in _SHIPPED_CONTEXTS or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = create_scratch_folder(spark, "code")
        write_file_atomically(spark, folder, _ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(join_path(folder, _ARCHIVE_NAME))
        _SHIPPED_CONTEXTS.add(sc)
