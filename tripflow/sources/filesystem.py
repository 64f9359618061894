"""File system helpers built on the Hadoop API, so they work on any storage that Spark can read."""

import re
import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import takewhile
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

PARQUET_MAGIC = b"PAR1"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_MAX_OPEN_FILES = 32


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to a folder path."""
    return "/".join([str(folder).rstrip("/"), *segments])


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def default_temporary_folder(spark: SparkSession) -> str:
    """Return the fully qualified URI of Hadoop's temporary folder on the session's default file system."""
    folder = spark._jsparkSession.sessionState().newHadoopConf().get("hadoop.tmp.dir")
    fs, hadoop_path = _resolve(spark, folder)
    return fs.makeQualified(hadoop_path).toString()


def literal_path(uri: str) -> str:
    """Decode a ``_metadata.file_path`` URI and escape glob characters so that Spark reads exactly that file."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def root_depth(spark: SparkSession, path: str) -> int:
    """Return the path depth of a source's root: its own folder, or the last folder before any wildcard."""
    fs, hadoop_path = _resolve(spark, path)
    segments = filter(None, fs.makeQualified(hadoop_path).toUri().getPath().split("/"))
    return len(
        list(takewhile(lambda segment: not _GLOB_CHARACTER.search(segment), segments))
    ) - is_file(spark, path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark treats as hidden; empty if the folder is missing."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not _is_hidden(name))


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """Find the first non-empty file for a file path, folder or glob, without a full recursive listing."""
    fs, hadoop_path = _resolve(spark, path)

    def find_non_empty_file(statuses: Iterable[JavaObject]) -> str | None:
        for status in statuses:
            if status.isDirectory():
                children = fs.listStatus(status.getPath())
                if found := find_non_empty_file(
                    child
                    for child in children
                    if not _is_hidden(child.getPath().getName())
                ):
                    return found
            elif status.getLen():
                return status.getPath().toString()
        return None

    matches = fs.globStatus(hadoop_path)
    if not matches:
        raise FileNotFoundError(path)
    return find_non_empty_file(matches)


def is_parquet_file(spark: SparkSession, path: str) -> bool:
    """Return whether a file starts with the Parquet magic bytes, regardless of its extension."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return all(stream.read() == byte for byte in PARQUET_MAGIC)


def read_first_lines(
    spark: SparkSession, uris: Sequence[str], line_end: str | None = None
) -> list[str | None]:
    """Read only the first line of each text file, decompressing if needed. Empty files yield None."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path_cls = hadoop.fs.Path
    reader_cls = hadoop.util.LineReader
    text_cls = hadoop.io.Text
    codec_factory = hadoop.io.compress.CompressionCodecFactory(hadoop_conf)

    def read_first_line(uri: str) -> str | None:
        hadoop_path = path_cls(unquote(uri))
        line = text_cls()
        stream = hadoop_path.getFileSystem(hadoop_conf).open(hadoop_path)
        codec = codec_factory.getCodec(hadoop_path)
        stream = codec.createInputStream(stream) if codec else stream
        with closing(
            reader_cls(stream, line_end.encode()) if line_end else reader_cls(stream)
        ) as reader:
            return (
                line.toString().removeprefix("\ufeff")
                if reader.readLine(line)
                else None
            )

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        return list(pool.map(read_first_line, uris))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_file_atomically(
    spark: SparkSession, folder: str, name: str, content: bytes
) -> None:
    """Create a small file atomically by renaming a temporary file. Fails if the target already exists."""
    fs, target_path = _resolve(spark, join_path(folder, name))
    _, temp_path = _resolve(spark, join_path(folder, f".{name}.{uuid.uuid4().hex}"))
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(bytearray(content))
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(join_path(folder, name))


class OwnedFolder:
    """A uniquely named folder created and owned by this object. Only owned folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = join_path(parent, self.name)
        self._filesystem, self._location = _resolve(spark, self.path)
        self._filesystem.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._filesystem.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._filesystem.deleteOnExit(self._location)
