"""Select a small subset of suffixes that is sufficient to detect every duplicate byte window.

Each window is anchored at its minimizer: the position whose following bytes have the smallest hash. This
depends only on the window's content, so equal windows have equal anchors, and adjacent windows usually
share one. Sorting only the anchored suffixes, about one in fifteen, therefore misses no duplicates.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tripflow.llm.arrays import (
    unpack_binary_array,
    run_start_mask,
    sliding_number_view,
    lengths_to_offsets,
    segment_ids,
    slices_by_weight,
    concat_ranges,
)

_SCAN_BYTES = 64 << 10
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class KeyLayout:
    """Byte layout of the fixed-width sort key for a suffix that anchors windows of ``window`` bytes.

    A key holds the suffix up to the end of its last window, then the bytes its windows cover before the anchor,
    then the minimum and maximum lead. A lead is the anchor's offset within a window. Unused bytes are 0.
    """

    window: int

    def __post_init__(self) -> None:
        if not 1 <= self.window <= 150:
            raise ValueError("a window has from 1 to 150 bytes")

    @property
    def stem(self) -> int:
        """The key prefix length: how many bytes from the anchor onward are guaranteed to be in all its windows."""
        return max(1, self.window * 4 // 9)

    @property
    def leads(self) -> int:
        """The number of possible anchor offsets within a window."""
        return self.window - self.stem + 1

    @property
    def width(self) -> int:
        """The key width in bytes."""
        return self.window + self.leads + 1

    def text_mask(self, min_lead: np.ndarray, max_lead: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes in each key that hold text."""
        return self._text_masks[min_lead, max_lead]

    @cached_property
    def _text_masks(self) -> np.ndarray:
        min_lead, max_lead, column = np.ogrid[: self.leads, : self.leads, : self.width]
        text_end = self.width - 2
        return (column < self.window - min_lead) | (
            (column >= text_end - max_lead) & (column < text_end)
        )


@dataclass(frozen=True)
class Suffixes:
    """A batch of suffix sort keys, with each suffix's source document and starting byte offset."""

    keys: np.ndarray
    rank: np.ndarray
    twin: np.ndarray
    position: np.ndarray

    def __len__(self) -> int:
        return len(self.keys)

    def __getitem__(self, rows: np.ndarray | slice) -> "Suffixes":
        return Suffixes(*[getattr(self, field.name)[rows] for field in fields(self)])

    @staticmethod
    def concat(parts: Sequence["Suffixes"]) -> "Suffixes":
        """Concatenate batches of suffixes row-wise."""
        return Suffixes(
            *[
                np.concatenate([getattr(part, field.name) for part in parts])
                for field in fields(Suffixes)
            ]
        )

    @property
    def least_lead(self) -> np.ndarray:
        """The anchor's offset within each suffix's last window."""
        return self.keys[:, -2]

    @property
    def greatest_lead(self) -> np.ndarray:
        """The anchor's offset within each suffix's first window."""
        return self.keys[:, -1]

    @property
    def first_window(self) -> np.ndarray:
        """The start offset of each suffix's first window."""
        return self.position - self.greatest_lead


def scan_suffixes(
    layout: KeyLayout, hot_prefixes: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[Suffixes]:
    """Yield suffixes from rows of ``rank``, ``twin`` and ``text``, scanning slices that cover each window exactly once."""
    for batch in batches:
        data, offsets = unpack_binary_array(batch["text"])
        ranks = batch["rank"].to_numpy()
        tiebreakers = batch["twin"].to_numpy()
        sizes = np.diff(offsets)
        slice_counts = np.maximum(0, (sizes - layout.window) // _SCAN_BYTES + 1)
        rows = segment_ids(slice_counts)
        slice_offsets = concat_ranges(0, slice_counts) * _SCAN_BYTES
        starts = offsets[rows] + slice_offsets
        lengths = np.minimum(
            sizes[rows] - slice_offsets, _SCAN_BYTES + layout.window - 1
        )
        for chunk in slices_by_weight(lengths, _SCAN_BYTES):
            bounds = lengths_to_offsets(lengths[chunk])
            keys, anchors = build_anchor_keys(
                layout,
                data[concat_ranges(starts[chunk], lengths[chunk])],
                bounds,
                hot_prefixes,
            )
            slice_ids = bounds.searchsorted(anchors, "right") - 1
            doc_rows = rows[chunk][slice_ids]
            yield Suffixes(
                keys,
                ranks[doc_rows],
                tiebreakers[doc_rows],
                anchors - bounds[slice_ids] + slice_offsets[chunk][slice_ids],
            )


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of bytes."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    hashes = np.zeros(len(rows), np.uint64)
    for word in padded.view(np.uint64).T:
        hashes = (hashes ^ word) * _MIXER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def has_hot_prefix(
    layout: KeyLayout, keys: np.ndarray, hot_prefixes: np.ndarray
) -> np.ndarray:
    """Return a mask of the keys whose prefix hash is in the sorted array ``hot_prefixes``."""
    if not len(hot_prefixes):
        return np.zeros(len(keys), bool)
    prefix_hashes = hash_rows(keys[:, : layout.stem])
    return (
        hot_prefixes.take(hot_prefixes.searchsorted(prefix_hashes), mode="clip")
        == prefix_hashes
    )


def build_anchor_keys(
    layout: KeyLayout, data: np.ndarray, offsets: np.ndarray, hot_prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort keys covering every window of the texts in ``data``, and their anchor positions in ``data``.

    A prefix shared by many documents would cause skew by sending many distinct keys to one group. For
    ``hot_prefixes``, each window therefore gets its own key, so only identical keys need to be co-located.
    """
    padding = np.zeros(layout.width + 8, np.uint8)
    padded = np.concatenate([padding, data, padding])
    starts = concat_ranges(
        offsets[:-1] + len(padding), np.maximum(0, np.diff(offsets) - layout.window + 1)
    )
    anchors = _find_minimizers(layout, padded)[starts]
    run_starts = np.flatnonzero(run_start_mask(anchors))
    anchors, starts, counts = (
        anchors[run_starts],
        starts[run_starts],
        np.diff(run_starts, append=len(starts)),
    )
    keys = _keys(
        layout, padded, anchors, anchors - starts - counts + 1, anchors - starts
    )

    is_hot = has_hot_prefix(layout, keys, hot_prefixes)
    hot_anchors = anchors[is_hot][segment_ids(counts[is_hot])]
    leads = hot_anchors - concat_ranges(starts[is_hot], counts[is_hot])
    keys = np.concatenate(
        [keys[~is_hot], _keys(layout, padded, hot_anchors, leads, leads)]
    )
    return keys, np.concatenate([anchors[~is_hot], hot_anchors]) - len(padding)


def _find_minimizers(layout: KeyLayout, data: np.ndarray) -> np.ndarray:
    """Return the minimizer position of the window starting at each byte, taking the leftmost on ties."""
    min_hashes = (
        sliding_number_view(data, "<u8") << np.uint64(8 * max(0, 8 - layout.stem))
    ) * _MIXER
    min_hashes &= ~_LOW_32_BITS_MASK
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    covered = 1
    while covered < layout.leads:
        step = min(covered, layout.leads - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    return (min_hashes & _LOW_32_BITS_MASK).view(np.int64)


def _keys(
    layout: KeyLayout,
    data: np.ndarray,
    anchors: np.ndarray,
    min_lead: np.ndarray,
    max_lead: np.ndarray,
) -> np.ndarray:
    lookback = layout.leads - 1
    context = sliding_window_view(data, lookback + layout.window)[anchors - lookback]
    keys = np.empty((len(anchors), layout.width), np.uint8)
    keys[:, : layout.window], keys[:, layout.window : -2] = (
        context[:, lookback:],
        context[:, :lookback],
    )
    keys *= layout.text_mask(min_lead, max_lead).view(np.uint8)
    keys[:, -2], keys[:, -1] = min_lead, max_lead
    return keys
