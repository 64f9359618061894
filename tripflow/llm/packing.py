"""Pack documents into training sequences using minimum bin slack.

Only documents longer than a sequence are split. Chunks are hash-partitioned into pools of bounded
size, and each pool is packed one sequence at a time: start with the longest remaining chunk, then
run a subset-sum search over the remaining lengths to minimize unused capacity. Partitioning into
pools is the only shuffle, and chunks that already fill a sequence bypass it.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence, Sized
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    iter_text_blocks,
)
from tripflow.llm.documents import select_texts
from tripflow.llm.scratch import Scratch
from tripflow.llm.tasks import Batches, map_batches, map_groups
from tripflow.llm.tokens import BLOCK_BYTES, encode_documents, broadcast_tokenizer

SEQUENCE_TOKENS = 2048

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, token_bytes binary"


def chunk_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into chunks of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based index), ``start`` in the document,
    ``length``, and the token ids as little-endian 32-bit ``token_bytes``. A null or empty text yields
    one chunk containing only ``end_id``. Duplicate rows and rows with a null id are chunked as usual.
    """
    chunk_fn = partial(
        _chunk_batches,
        broadcast_tokenizer(docs.sparkSession, tokenizer_file),
        end_id,
        capacity,
    )
    return map_batches(select_texts(docs), chunk_fn, _CHUNKS_SCHEMA)


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_size: int = 5000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, starting at 0 with no gaps.

    Each row must have a ``length`` from 1 to ``capacity``; any other value is an error. Input columns
    are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Chunks of
    equal length are interchangeable, and empty input gives empty output. Pools hold about ``pool_size``
    chunks regardless of their ids or lengths. A sequence's chunks are returned contiguously, in order.
    """
    rows = chunks.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    numbered = Scratch(chunks.sparkSession, "packing").stage(
        rows.withColumn("no", F.monotonically_increasing_id())
    )
    is_full = F.col("row.length").eqNullSafe(capacity)
    full_chunks = numbered.filter(is_full).select(
        "row", F.col("no").alias("sequence_id"), F.lit(0).alias("offset")
    )
    short_chunks = numbered.filter(~is_full)
    num_pools = max(1, -(-short_chunks.count() // pool_size))
    pooled = short_chunks.withColumn("pool", F.pmod(F.xxhash64("no"), F.lit(num_pools)))
    schema = (
        StructType([numbered.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = map_groups(pooled, "pool", partial(_pack_pool, capacity), schema)
    return packed.union(full_chunks).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``token_bytes`` with the ``doc_ids`` and ``lengths`` of its chunks."""
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_bytes"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_bytes", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_bytes"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def pack_bins(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Pack ``lengths`` into bins and yield the indices of the items in each bin."""
    indices_by_length = defaultdict(list)
    for index, length in enumerate(lengths):
        indices_by_length[length].append(index)
    if not all(length in range(1, capacity + 1) for length in indices_by_length):
        raise ValueError(f"every length must be from 1 to {capacity}")
    available = sorted(indices_by_length)

    def pop_index(length: int) -> int:
        if len(indices_by_length[length]) == 1:
            del available[bisect_left(available, length)]
        return indices_by_length[length].pop()

    while available:
        longest = pop_index(available[-1])
        yield [
            longest,
            *map(
                pop_index,
                _solve_subset_sum(
                    available, indices_by_length, capacity - lengths[longest]
                ),
            ),
        ]


def _solve_subset_sum(
    available: Sequence[int], indices_by_length: Mapping[int, Sized], capacity: int
) -> list[int]:
    """Return the lengths with the largest sum that does not exceed ``capacity``.

    Longer items are tried first, to save shorter ones for later bins. Bit ``n`` of ``reachable`` is
    set if some subset of the lengths tried so far sums to ``n``.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for index in reversed(range(bisect_right(available, capacity))):
        length = available[index]
        for _ in range(min(len(indices_by_length[length]), capacity // length)):
            steps.append((length, reachable))
            reachable |= reachable << length & capacity_mask
        if reachable >> capacity:
            break
    remaining = reachable.bit_length() - 1
    selected = []
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining & 1:
            selected.append(length)
            remaining -= length
    return selected[::-1]


def _chunk_batches(
    tokenizer: Broadcast, end_id: int, capacity: int, batches: Batches
) -> Batches:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        token_ids, offsets = encode_documents(tokenizer, block["text"], end_id)
        doc_lengths = np.diff(offsets)
        chunk_counts = -(-doc_lengths // capacity)
        doc_indices = segment_ids(chunk_counts)
        chunk_indices = concat_ranges(0, chunk_counts)
        lengths = np.minimum(
            capacity, doc_lengths[doc_indices] - chunk_indices * capacity
        )
        columns = {
            "doc_id": block["doc_id"].take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * capacity,
            "length": lengths,
            "token_bytes": to_binary_array(
                token_ids.astype("<u4"), lengths_to_offsets(lengths)
            ),
        }
        yield pa.record_batch(columns)


def _pack_pool(capacity: int, pool: pa.Table) -> pa.Table:
    """Pack one pool into sequences, using the row id of each sequence's first chunk as its ``sequence_id``."""
    sort_order = pool["no"].to_numpy().argsort()
    lengths = pc.struct_field(pool["row"], "length").take(sort_order)
    bins = list(pack_bins(lengths.to_pylist(), capacity))
    chunk_indices = np.concatenate(bins)
    bin_sizes = list(map(len, bins))
    bin_starts = np.repeat(lengths_to_offsets(bin_sizes)[:-1], bin_sizes)
    starts = lengths_to_offsets(lengths.to_numpy()[chunk_indices])[:-1]
    rows = pool.take(sort_order[chunk_indices])
    columns = {
        "row": rows["row"],
        "sequence_id": rows["no"].take(bin_starts),
        "offset": starts - starts[bin_starts],
    }
    return pa.table(columns)
