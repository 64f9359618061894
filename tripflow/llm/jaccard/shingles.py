"""Word shingle sets and their prefixes under global orderings, for prefix filtering.

The slack of a set is the maximum number of its elements that a similar set can lack. Under any
global ordering, two similar sets therefore share one of their first ``slack + 1`` elements.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripflow.llm.arrays import run_start_mask, lengths_to_offsets, concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Arbitrary odd multipliers. Each permutes the tokens, defining an additional global ordering.
_PERMUTATION_MULTIPLIERS = (
    np.uint64(0xBF58476D1CE4E5B9),
    np.uint64(0x94D049BB133111EB),
)


@dataclass(frozen=True)
class JaccardSimilarity:
    """A Jaccard similarity threshold of ``percent`` over sets of shingles of ``words`` words.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size has
    one shingle, and a text without words has none and never matches.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and the similarity is from 1 to 100 percent"
            )

    def slack(self, size: int) -> int:
        """Return the maximum number of a set's elements that can be missing from a similar set."""
        return size * (100 - self.percent) // 100

    def holds(self, overlap: int, size: int, other_size: int) -> bool:
        """Return whether sets of these sizes that share ``overlap`` elements meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def shingles(self, text: str) -> Iterator[tuple[bytes, ...]]:
        """Return the unhashed shingles of a text, including duplicates."""
        words = text.encode().lower().split()
        return zip(*[words[start:] for start in range(min(self.words, len(words)))])

    def token_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit tokens. Longer, typically rarer, shingles sort first."""
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = word_lists.flatten().dictionary_encode()
        vocabulary = words.dictionary.cast(pa.binary())
        lengths = np.minimum(pc.binary_length(vocabulary).to_numpy(), 255).astype(
            np.uint64
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        codes = words.indices.to_numpy()
        is_word = (lengths > 0)[codes]
        codes = codes[is_word]
        counts = np.diff(lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()])

        # Zero-pad each text so that short texts still produce a full shingle.
        offsets = lengths_to_offsets(counts + self.words)
        positions = concat_ranges(offsets[:-1], counts)
        word_hashes, word_lengths = np.zeros((2, offsets[-1] + self.words), np.uint64)
        word_hashes[positions], word_lengths[positions] = hashes[codes], lengths[codes]
        digests, shingle_lengths = np.zeros((2, offsets[-1]), np.uint64)
        for i in range(self.words):
            digests = (
                digests ^ digests >> np.uint64(29) ^ word_hashes[i:][: offsets[-1]]
            ) * _HASH_MULTIPLIER
            shingle_lengths += word_lengths[i:][: offsets[-1]]
        tokens = ~np.minimum(shingle_lengths, np.uint64(255)) << np.uint64(
            56
        ) | digests >> np.uint64(8)

        for start, count in zip(offsets.tolist(), counts.tolist()):
            text_tokens = np.sort(
                tokens[start : start + max(count - self.words + 1, min(count, 1))]
            )
            yield text_tokens[run_start_mask(text_tokens)]

    def shuffled_prefixes(self, tokens: np.ndarray) -> list[list[int]]:
        """Return the prefixes of a non-empty set under two independent pseudorandom orderings."""
        slack = self.slack(len(tokens))
        return [
            np.partition(tokens * factor, slack)[: slack + 1].tolist()
            for factor in _PERMUTATION_MULTIPLIERS
        ]
