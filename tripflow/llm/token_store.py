"""Store a corpus as token ids in Parquet list columns, laid out for selective reads.

A store is a folder with two tables. ``tokens`` has one row per document, sorted by ``doc_id`` and
split into single-file shards. ``shards`` records each shard's token offset, so a document's global
offset can be computed without a second pass over the tokens. Row groups and pages are small and
indexed: a filter on ids or offsets reads only the pages it needs, and column pruning skips the
tokens entirely for queries on the other columns.
"""

from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.arrays import to_list_array, iter_text_blocks
from tripflow.llm.documents import text_hash, select_texts
from tripflow.llm.scratch import create_writer
from tripflow.llm.tasks import Batches, map_batches
from tripflow.llm.tokens import BLOCK_BYTES, encode_documents, broadcast_tokenizer
from tripflow.operators.joins import broadcast_if_small
from tripflow.sources.filesystem import join_path

_TOKENS_SCHEMA = "shard int, doc_id long, start_in_shard long, end_in_shard long, token_ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start long, shard_end long"
_ENCODINGS = {
    "dictionary": {"parquet.writer.version": "v1", "parquet.enable.dictionary": "true"},
    "delta": {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"},
}


def write_token_store(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str | None = None,
    encoding: Literal["dictionary", "delta"] = "dictionary",
    row_group_bytes: int = 8 << 20,
    page_bytes: int = 256 << 10,
) -> None:
    """Tokenize each document, append ``end_id``, and write a new store. Fails if one already exists in ``folder``.

    Null or empty text is stored as just ``end_id``, and long text is never truncated. Rows with
    duplicate ids are all stored in a deterministic order, and null ids sort last. Empty input
    produces an empty store.
    """
    if encoding not in _ENCODINGS:
        raise ValueError(
            f"unknown encoding {encoding!r}; choose from {', '.join(_ENCODINGS)}"
        )
    # Including the source partition id lets duplicate rows spread across shards.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    texts = select_texts(docs, text_hash(), F.spark_partition_id().alias("origin"))
    shards = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = shards.select(F.spark_partition_id().alias("shard"), "doc_id", "text")
    encode = partial(
        _encode_shard, broadcast_tokenizer(docs.sparkSession, tokenizer_file), end_id
    )
    layout_options = {
        "parquet.block.size": row_group_bytes,
        "parquet.page.size": page_bytes,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.row.count.limit": 512,
    }
    writer = create_writer(map_batches(shards, encode, _TOKENS_SCHEMA)).options(
        **layout_options, **_ENCODINGS[encoding]
    )
    writer.parquet(join_path(folder, "tokens"))
    _compute_shard_bounds(_read_tokens(docs.sparkSession, folder)).write.parquet(
        join_path(folder, "shards")
    )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``."""
    shards = _read_shards(spark, folder)
    return _with_global_offsets(
        _read_tokens(spark, folder), broadcast_if_small(shards, shards.count())
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Read the rows of ``read_token_store`` that overlap the global token range ``[start, end)``."""
    shards = _read_shards(spark, folder).filter(
        (F.col("shard_end") > start) & (F.col("shard_start") < end)
    )
    shard_offset = F.struct("shard", "shard_start")
    first, last, num_shards = shards.agg(
        F.min(shard_offset), F.max(shard_offset), F.count("*")
    ).first()
    predicate = F.lit(False)
    if num_shards and start < end:
        shard = F.col("shard")
        after_start = (shard > first.shard) | (
            F.col("end_in_shard") > start - first.shard_start
        )
        before_end = (shard < last.shard) | (
            F.col("start_in_shard") < end - last.shard_start
        )
        predicate = shard.between(first.shard, last.shard) & after_start & before_end
    return _with_global_offsets(
        _read_tokens(spark, folder).filter(predicate),
        broadcast_if_small(shards, num_shards),
    )


def _encode_shard(tokenizer: Broadcast, end_id: int, batches: Batches) -> Batches:
    tokens_written = 0
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        ids, offsets = encode_documents(tokenizer, block["text"], end_id)
        columns = {
            "shard": block["shard"],
            "doc_id": block["doc_id"],
            "start_in_shard": tokens_written + offsets[:-1],
            "end_in_shard": tokens_written + offsets[1:],
            "token_ids": to_list_array(ids.astype(np.int32, copy=False), offsets),
        }
        yield pa.record_batch(columns)
        tokens_written += len(ids)


def _compute_shard_bounds(tokens: DataFrame) -> DataFrame:
    """Compute each shard's global start and end offsets. The unpartitioned window has only one row per shard."""
    shard_sizes = tokens.groupBy("shard").agg(F.max("end_in_shard").alias("size"))
    end = F.sum("size").over(Window.orderBy("shard"))
    return shard_sizes.select(
        "shard", (end - F.col("size")).alias("shard_start"), end.alias("shard_end")
    )


def _read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(join_path(folder, "tokens"))


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(join_path(folder, "shards"))


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    return tokens.join(shards, "shard").select(
        "doc_id",
        (F.col("shard_start") + F.col("start_in_shard")).alias("start"),
        (F.col("end_in_shard") - F.col("start_in_shard")).alias("n_tokens"),
        "token_ids",
    )
