"""Format conversations as training text with a loss mask, and parse that text back into turns.

Each turn has five segments: opener, role, separator, content and closer. For a whole batch of
turns, numpy computes offsets from the segment lengths and scatters each segment type into one
preallocated Arrow buffer, which avoids string concatenation.
"""

import hashlib
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.arrays import (
    unpack_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_text_blocks,
)
from tripflow.llm.scratch import Scratch
from tripflow.llm.tasks import Batches, map_batches, iter_rows

_ESCAPE = "\\"
_BLOCK_BYTES = 2 << 20
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_PARTS_SCHEMA = f"conv_id long, section long, part long, whole boolean, text string, loss_spans {_SPANS_TYPE}"
_SUMMARIES_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_HASHED_COLUMNS = ("transcript", "loss_text")


@dataclass(frozen=True)
class ChatTemplate:
    r"""The markers that delimit a turn.

    In roles and texts, backslashes are doubled, the opener is escaped as ``\1`` and the closer as ``\2``.
    In roles, the separator is also escaped as ``\3``. Markers match with or without their surrounding
    whitespace, as a tokenizer would see them. Escaping is reversible and prevents turn injection.
    """

    opener: str = "### "
    closer: str = "</turn>"
    separator: str = ": "

    def __post_init__(self) -> None:
        for marker in astuple(self):
            if not marker or set(marker) & set(_ESCAPE + "123"):
                raise ValueError(
                    f"{marker!r} is empty or holds a character of the escapes"
                )
        for marker in (self.closer, self.separator):
            if any(
                marker.startswith(marker[offset:]) for offset in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} overlaps itself, so the end of a text could pass for its start"
                )

    def escape(self, text: Column, is_role: bool = False) -> Column:
        """Escape backslashes and template markers in the text."""
        text = F.replace(text, F.lit(_ESCAPE), F.lit(2 * _ESCAPE))
        for marker, code in self._codes()[: 3 if is_role else 2]:
            text = F.replace(text, F.lit(marker), F.lit(code))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to recover the original text."""

        def restore_markers(fragment: Column) -> Column:
            for marker, code in self._codes():
                fragment = F.replace(fragment, F.lit(code), F.lit(marker))
            return fragment

        unescaped = F.array_join(
            F.transform(F.split(text, r"\\\\"), restore_markers), _ESCAPE
        )
        return F.when(text.contains(_ESCAPE), unescaped).otherwise(text)

    def _codes(self) -> list[tuple[str, str]]:
        return [
            (marker.strip() or marker, f"{_ESCAPE}{code}")
            for code, marker in enumerate(astuple(self), 1)
        ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    section_turns: int = 1024,
    part_bytes: int = 256 << 10,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``section``, ``part``, the formatted ``text``, and ``loss_spans``: end-exclusive
    code point ranges covering the content from ``loss_roles``. A typical conversation produces one row,
    flagged ``whole``. A very long one is distributed across tasks in sections of ``section_turns`` turn
    numbers, each split at turn boundaries into parts of about ``part_bytes``. Concatenating the rows
    in section and part order gives the full text.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and
    text, and duplicate rows are preserved. Rows with a null id form one conversation. Empty input
    returns an empty result.
    """
    rows = turns.select(
        *[F.col(name).cast("long").alias(name) for name in ("conv_id", "turn")],
        *[
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ],
    ).withColumn(
        "section", F.coalesce(F.expr(f"turn div {section_turns:d}"), F.lit(2**63 - 1))
    )
    sort_keys = [F.asc_nulls_last("turn"), "role", "text"]
    section_window = Window.partitionBy("conv_id", "section")
    running_window = section_window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    size = (
        F.octet_length("role")
        + F.octet_length("text")
        + len("".join(astuple(template)))
    )
    chunked = _with_multi_section_turn_count(rows).withColumn(
        "part", F.floor((F.sum(size).over(running_window) - size) / part_bytes)
    )
    chunked = chunked.withColumn(
        "whole", F.isnull("spread_turns") & (F.max("part").over(section_window) == 0)
    )
    escaped = chunked.sortWithinPartitions(
        "conv_id", "section", *sort_keys, "part"
    ).select(
        "conv_id",
        "section",
        "part",
        "whole",
        F.col("role").isin(*loss_roles).alias("has_loss"),
        template.escape(F.col("role"), is_role=True).alias("role"),
        template.escape(F.col("text")).alias("text"),
    )
    return map_batches(escaped, partial(_format_parts, template), _PARTS_SCHEMA)


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted rows, adding unescaped ``turns`` (role, text) and the ``loss_text`` the loss mask selects."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, template.separator, 1)
        text = F.substr(turn, F.length(role) + len(template.separator) + 1)
        return F.struct(
            template.unescape(role).alias("role"), template.unescape(text).alias("text")
        )

    def extract_span(span: Column) -> Column:
        return template.unescape(
            F.substr("text", span["start"] + 1, span["end"] - span["start"])
        )

    turn_pattern = rf"(?s)\G\Q{template.opener}\E(.*?\Q{template.separator}\E.*?)\Q{template.closer}\E"
    turns = F.transform(F.regexp_extract_all("text", F.lit(turn_pattern)), parse_turn)
    return formatted.withColumns(
        {
            "turns": turns,
            "loss_text": F.array_join(F.transform("loss_spans", extract_span), ""),
        }
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return per-conversation counts and SHA-256 digests of the turns and loss text from ``parse_conversations``.

    A turn is hashed as its role and its text, each followed by a line feed. Rows are parsed map-side,
    and ``whole`` rows are hashed there too, so their text is not shuffled. SHA-256 must be computed
    sequentially, so the parts of a longer conversation stream through one task in constant memory.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    parts = parse_conversations(formatted, template).select(
        "conv_id",
        "section",
        "part",
        "whole",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("transcript"),
        "loss_text",
        F.length("loss_text").alias("loss_chars"),
        F.length("text").alias("formatted_chars"),
    )
    for name in _HASHED_COLUMNS:
        parts = parts.withColumn(
            name, F.when(F.col("whole"), F.sha2(name, 256)).otherwise(F.col(name))
        )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return map_batches(sorted_parts, _audit_batches, _SUMMARIES_SCHEMA)


def _with_multi_section_turn_count(turns: DataFrame) -> DataFrame:
    """Add ``spread_turns``: the turn count of a multi-section conversation, else null. Counting reads no text."""
    turn_counts = turns.groupBy("conv_id").agg(
        F.count("*").alias("spread_turns"),
        (F.min("section") < F.max("section")).alias("is_spread"),
    )
    multi_section = turn_counts.filter("is_spread").drop("is_spread")
    scratch = Scratch(turns.sparkSession, "conversations")
    return scratch.join(
        turns,
        multi_section,
        ["conv_id"],
        "left",
        null_safe=True,
        counted_in="spread_turns",
    )


def _format_parts(template: ChatTemplate, batches: Batches) -> Batches:
    """Format sorted turns into parts, buffering each block's last part because it may continue in the next block."""
    pending = []
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        turns = pa.concat_batches([*pending, block])
        part_starts = _find_part_starts(turns)
        pending = [turns[part_starts[-1] :]]
        if len(part_starts) > 1:
            yield _assemble_parts(template, turns[: part_starts[-1]], part_starts)
    for turns in pending:
        yield _assemble_parts(template, turns, np.array([0, turns.num_rows]))


def _find_part_starts(turns: pa.RecordBatch) -> np.ndarray:
    ids = turns["conv_id"]
    keys = np.column_stack(
        [
            ids.is_null().cast(pa.int64()),
            ids.fill_null(0),
            turns["section"],
            turns["part"],
        ]
    )
    return np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))


def _assemble_parts(
    template: ChatTemplate, turns: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Build one formatted row from the turns between each pair of consecutive ``bounds``."""
    opener, closer, separator = (
        pa.repeat(marker, turns.num_rows) for marker in astuple(template)
    )
    segments = [opener, turns["role"], separator, turns["text"], closer]
    n_segments, content_idx = len(segments), 3

    sources = [unpack_binary_array(segment) for segment in segments]
    lengths = np.column_stack([np.diff(offsets) for _, offsets in sources])
    byte_offsets = lengths_to_offsets(lengths.ravel())
    buffer = pa.allocate_buffer(byte_offsets[-1])
    target = np.frombuffer(buffer, np.uint8)
    for segment_idx, (data, _) in enumerate(sources):
        target[
            concat_ranges(
                byte_offsets[segment_idx:-1:n_segments], lengths[:, segment_idx]
            )
        ] = data
    row_offsets = pa.array(byte_offsets[bounds * n_segments], pa.int32())
    text = pa.StringArray.from_buffers(
        len(bounds) - 1, row_offsets.buffers()[1], buffer
    )

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    part_starts = np.repeat(char_offsets[bounds[:-1] * n_segments], np.diff(bounds))
    has_loss = turns["has_loss"].to_numpy(zero_copy_only=False)
    span_bounds = [
        (char_offsets[idx::n_segments] - part_starts)[has_loss]
        for idx in (content_idx, content_idx + 1)
    ]
    spans = to_list_array(
        pa.StructArray.from_arrays(span_bounds, ["start", "end"]),
        lengths_to_offsets(has_loss)[bounds],
    )

    keys = turns.select(["conv_id", "section", "part", "whole"]).take(bounds[:-1])
    return keys.append_column("text", text).append_column("loss_spans", spans)


def _audit_batches(batches: Batches) -> Batches:
    conversations = groupby(iter_rows(batches), itemgetter("conv_id"))
    summaries = (
        _summarize_conversation(conv_id, parts) for conv_id, parts in conversations
    )
    while rows := list(islice(summaries, 4096)):
        batch = pa.RecordBatch.from_pylist(rows)
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _summarize_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    """Aggregate parts into counts and digests. The text columns of a ``whole`` row already contain digests."""
    transcript_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        transcript_hash.update(part["transcript"].encode())
        loss_hash.update(part["loss_text"].encode())
        n_turns += part["n_turns"]
        loss_chars += part["loss_chars"]
        formatted_chars += part["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": (
            part["transcript"] if part["whole"] else transcript_hash.hexdigest()
        ),
        "loss_chars": loss_chars,
        "loss_sha256": part["loss_text"] if part["whole"] else loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
