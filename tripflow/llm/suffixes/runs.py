"""Front coding (prefix compression) for sorted runs of suffixes.

Each run has an LCP array: the length of each key's longest common prefix with the previous key.
Those prefix bytes are omitted from the shuffle, and the merge never compares them again.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import zstandard

from tripflow.llm.arrays import lengths_to_offsets
from tripflow.llm.suffixes.anchors import KeyLayout, Suffixes

_HEADER_DTYPE = np.dtype(
    [
        ("shared", "u1"),
        ("least", "u1"),
        ("greatest", "u1"),
        ("rank", "<i8"),
        ("twin", "<i8"),
        ("position", "<u4"),
    ]
)


def as_byte_strings(keys: np.ndarray) -> np.ndarray:
    """View rows of bytes as fixed-width strings that NumPy sorts and searches lexicographically."""
    return np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel()


def common_prefix_lengths(keys: np.ndarray) -> np.ndarray:
    """Return the length of each key's common prefix with the previous key, or 0 for the first key."""
    mismatches = np.ones((len(keys), keys.shape[1] + 1), bool)
    mismatches[1:, :-1] = keys[1:] != keys[:-1]
    return mismatches.argmax(axis=1)


def encode_runs(
    layout: KeyLayout, suffixes: Suffixes, bounds: np.ndarray
) -> Iterator[tuple[bytes, bytes]]:
    """Yield the compressed fixed-width headers and front-coded text of each sorted run delimited by ``bounds``."""
    lcps = common_prefix_lengths(suffixes.keys)
    lcps[bounds[:-1]] = 0
    columns = [
        lcps,
        suffixes.least_lead,
        suffixes.greatest_lead,
        suffixes.rank,
        suffixes.twin,
        suffixes.position,
    ]
    headers = np.rec.fromarrays(columns, dtype=_HEADER_DTYPE)
    encoded_mask = _encoded_byte_mask(layout, headers)
    byte_planes = (
        headers.view(np.uint8, np.ndarray).reshape(-1, _HEADER_DTYPE.itemsize).T
    )
    compress = zstandard.ZstdCompressor().compress
    for start, end in pairwise(bounds):
        yield compress(byte_planes[:, start:end].tobytes()), compress(
            suffixes.keys[start:end][encoded_mask[start:end]]
        )


def decode_runs(
    layout: KeyLayout, headers: Sequence[bytes], payloads: Sequence[bytes]
) -> tuple[Suffixes, np.ndarray, np.ndarray]:
    """Decode runs and return their concatenated suffixes, the LCP array and the run boundaries."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(header), np.uint8).reshape(_HEADER_DTYPE.itemsize, -1)
        for header in headers
    ]
    records = np.ascontiguousarray(np.hstack(byte_planes).T).view(_HEADER_DTYPE).ravel()
    keys = np.zeros((len(records), layout.width), np.uint8)
    keys[_encoded_byte_mask(layout, records)] = np.frombuffer(
        b"".join(map(decompress, payloads)), np.uint8
    )
    lcps = records["shared"].astype(np.int64)
    _restore_prefixes(keys, lcps)
    keys[:, -2], keys[:, -1] = records["least"], records["greatest"]
    suffixes = Suffixes(
        keys, *[records[name].astype(np.int64) for name in ("rank", "twin", "position")]
    )
    return suffixes, lcps, lengths_to_offsets([plane.shape[1] for plane in byte_planes])


def _encoded_byte_mask(layout: KeyLayout, headers: np.ndarray) -> np.ndarray:
    after_prefix = np.triu(np.ones((layout.width + 1, layout.width), bool))
    mask = layout.text_mask(headers["least"], headers["greatest"])
    mask &= after_prefix[headers["shared"]]
    return mask


def _restore_prefixes(keys: np.ndarray, lcps: np.ndarray) -> None:
    """Restore omitted prefix bytes in place, forward-filling each column from the last key that stored the byte."""
    rows = np.arange(len(keys))
    for column in range(keys.shape[1]):
        rows = rows[lcps[rows] > column]
        follows_source = np.diff(rows, prepend=-1) > 1
        keys[rows, column] = keys[
            np.maximum.accumulate((rows - 1) * follows_source), column
        ]
