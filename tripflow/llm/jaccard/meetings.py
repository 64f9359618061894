"""Link similar documents within a candidate group: a bounded set of documents compared by one task.

Sets of members are stored as integer bitmasks. For each ordering, an inverted index maps prefix tokens
to the members that contain them. A new member's candidates are those that share a prefix token with it
under every ordering. Only candidates not already connected to it are verified, using the actual
shingles, so a group produces fewer edges than it has members.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tripflow.llm.arrays import iter_text_blocks
from tripflow.llm.jaccard.shingles import JaccardSimilarity
from tripflow.llm.tasks import Batches

BLOCK_BYTES = 1 << 20


@dataclass
class Candidate:
    """A document in a candidate group. Members with the same ``label`` or non-null ``side`` are not compared."""

    label: int
    side: int | None
    text: str
    size: int
    prefixes: Sequence[Sequence[int]]
    shingle_bits: int = 0


class CandidateGroup:
    """Indexes candidates incrementally and tracks their connected components with union-find."""

    def __init__(self, similarity: JaccardSimilarity):
        self._similarity = similarity
        self._members: list[Candidate] = []
        self._indexes: dict[int, dict[int, int]] = defaultdict(dict)
        self._on_side: dict[int | None, int] = defaultdict(int)
        self._with_root: dict[int, int] = defaultdict(int)
        self._parents: dict[int, int] = {}
        self._shingle_numbers: dict[tuple[bytes, ...], int] = {}

    def admit(self, member: Candidate) -> list[tuple[int, int]]:
        """Add a member and return the label pairs that it newly connects."""
        member_bit = 1 << len(self._members)
        root = self._root(member.label)
        self._members.append(member)
        self._with_root[root] |= member_bit
        if member.side is not None:
            self._on_side[member.side] |= member_bit
        candidate_mask = (
            self._index(member, member_bit)
            & ~self._on_side[member.side]
            & ~self._with_root[root]
        )
        edges = []
        while candidate_mask:
            lowest_bit = candidate_mask & -candidate_mask
            candidate_mask ^= lowest_bit
            other = self._members[lowest_bit.bit_length() - 1]
            if self._are_similar(member, other):
                other_root = self._root(other.label)
                self._parents[root] = other_root
                self._with_root[other_root] |= self._with_root.pop(root)
                edges.append((root, other_root))
                root = other_root
                candidate_mask &= ~self._with_root[root]
        return edges

    def _index(self, member: Candidate, member_bit: int) -> int:
        """Index the member's prefixes and return a bitmask of earlier members sharing a token under every ordering."""
        candidate_mask = member_bit - 1
        for ordering, prefix in enumerate(member.prefixes):
            index, overlap_mask = self._indexes[ordering], 0
            for token in prefix:
                posting_mask = index.get(token, 0)
                index[token] = posting_mask | member_bit
                overlap_mask |= posting_mask
            candidate_mask &= overlap_mask
        return candidate_mask

    def _root(self, label: int) -> int:
        while label in self._parents:
            label = self._parents[label]
        return label

    def _are_similar(self, member: Candidate, other: Candidate) -> bool:
        if not self._similarity.holds(
            min(member.size, other.size), member.size, other.size
        ):
            return False
        intersection_size = (
            self._shingle_bits(member) & self._shingle_bits(other)
        ).bit_count()
        return self._similarity.holds(intersection_size, member.size, other.size)

    def _shingle_bits(self, member: Candidate) -> int:
        """Return the member's shingles as a cached bitset, with one bit per distinct shingle in the group."""
        if not member.shingle_bits:
            vocab = self._shingle_numbers
            shingle_ids = [
                vocab.setdefault(shingle, len(vocab))
                for shingle in self._similarity.shingles(member.text)
            ]
            present = np.zeros(len(vocab), bool)
            present[shingle_ids] = True
            member.shingle_bits = int.from_bytes(
                np.packbits(present, bitorder="little"), "little"
            )
        return member.shingle_bits


def link_meetings(similarity: JaccardSimilarity, batches: Batches) -> Batches:
    """Yield (``node``, ``root``) edges from rows of ``meeting``, ``side``, ``label``, ``text`` and ``prefix``.

    ``meeting`` identifies the candidate group, whose rows must be contiguous. ``prefix`` is the
    document's prefix under the frequency ordering (rarest first).
    """
    edges = _iter_edges(similarity, batches)
    while chunk := list(islice(edges, 1 << 16)):
        yield pa.record_batch(
            [pa.array(labels, pa.int64()) for labels in zip(*chunk)], ["node", "root"]
        )


def _iter_edges(
    similarity: JaccardSimilarity, batches: Batches
) -> Iterator[tuple[int, int]]:
    for _, keyed_members in groupby(
        _iter_candidates(similarity, batches), itemgetter(0)
    ):
        group = CandidateGroup(similarity)
        for _, member in keyed_members:
            yield from group.admit(member)


def _iter_candidates(
    similarity: JaccardSimilarity, batches: Batches
) -> Iterator[tuple[dict, Candidate]]:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        for row, tokens in zip(block.to_pylist(), similarity.token_sets(block["text"])):
            prefixes = [row["prefix"], *similarity.shuffled_prefixes(tokens)]
            yield row["meeting"], Candidate(
                row["label"], row["side"], row["text"], len(tokens), prefixes
            )
