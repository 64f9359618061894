"""Group documents into connected components of the similarity graph, without enumerating all similar pairs.

1. Deduplicate documents with identical shingle sets.
2. Apply a prefix filter under the first global ordering, ascending exact shingle frequency. Most
   documents share no prefix token, so they cannot match and are pruned. The rest are candidates,
   bucketed by each combination of prefix token and size class.
3. Compare candidates with the pivot (most typical member) of each of their buckets, in candidate groups
   of bounded size. This takes linear work and connects even the largest near-duplicate cluster.
4. Search buckets that still span several components exhaustively, comparing blocks pairwise.

The other orderings filter pairs within each candidate group (the ``meeting`` column). There are no
false negatives, and no step holds a whole bucket in memory.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.arrays import to_list_array, lengths_to_offsets, iter_text_blocks
from tripflow.llm.components import connected_components
from tripflow.llm.documents import ROW_KEY, doc_id_sort_key, text_hash, select_texts
from tripflow.llm.jaccard.meetings import BLOCK_BYTES, link_meetings
from tripflow.llm.jaccard.shingles import JaccardSimilarity
from tripflow.llm.scratch import Scratch
from tripflow.llm.tasks import Batches, map_batches

_SKETCHES_SCHEMA = "doc_id long, text_hash long, size long, digest binary, spare int, tokens array<long>"
_MIN_EXTRA_TOKENS = 16
_SIZE_CLASS_RATIO = 1.25
_SAMPLE_FRACTION = 1 / 64
_MAX_HOT_TOKENS = 1 << 16
# Each member counts as at least 1 / _MEMBERS_PER_BLOCK of a block, so blocks of tiny documents are also bounded.
_MEMBERS_PER_BLOCK = 1000


def group_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_shingles: int = 250_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``group_size``, ``kept`` and ``text_hash`` per document.

    ``component_id`` is the smallest id in the connected component, and only that row is marked
    ``kept``. The similarity threshold is inclusive. A candidate group holds about twice
    ``block_shingles`` shingles, or two very long texts.

    A text that is null or has no words forms its own component. Repeated rows are linked like other
    duplicates, but rows that only share an id are not. Null ids sort last. Empty input returns an
    empty result.
    """
    spark = docs.sparkSession
    texts = select_texts(docs, text_hash())
    with Scratch(spark, "jaccard") as scratch:
        sketches = map_batches(
            texts, partial(_build_sketches, similarity), _SKETCHES_SCHEMA
        )
        sketches = scratch.stage(
            sketches.withColumn("node", F.monotonically_increasing_id())
        )
        duplicate_edges = scratch.stage(_link_identical_sets(scratch, sketches))
        distinct = scratch.join(
            sketches, duplicate_edges.select("node"), ["node"], "left_anti"
        )
        shared_tokens = _find_shared_tokens(
            scratch, distinct, _find_hot_tokens(scratch, sketches)
        )
        search = _CandidateSearch(
            scratch,
            similarity,
            block_shingles,
            _contenders(scratch, distinct, shared_tokens, texts),
        )
        components = connected_components(scratch, search.meet_pivots())
        components = connected_components(
            scratch,
            components.union(search.meet_the_rest(components)).union(duplicate_edges),
        )
        return Scratch(spark, "groups").stage(
            _assign_component_ids(scratch, sketches, components)
        )


def _build_sketches(similarity: JaccardSimilarity, batches: Batches) -> Batches:
    """Build a sketch of each set: its prefix under the length ordering, plus ``spare`` extra tokens.

    The number of these tokens missing from a similar set's sketch is at most the slack plus the
    difference in extra tokens. The most frequent tokens can therefore be pruned later, up to the
    number of extra tokens in the smallest set that could match.
    """

    def count_extra_tokens(size: int) -> int:
        return _MIN_EXTRA_TOKENS + similarity.slack(size) // 2

    for block in iter_text_blocks(batches, BLOCK_BYTES):
        sets = list(similarity.token_sets(block["text"]))
        sizes = [len(tokens) for tokens in sets]
        min_overlaps = [size - similarity.slack(size) for size in sizes]
        prefixes = [
            tokens[: similarity.slack(size) + 1 + count_extra_tokens(size)]
            for tokens, size in zip(sets, sizes)
        ]
        columns = {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "size": sizes,
            "digest": [xxhash.xxh3_128_digest(tokens) for tokens in sets],
            "spare": pa.array(
                [
                    min(count_extra_tokens(overlap), overlap - 1)
                    for overlap in min_overlaps
                ],
                pa.int32(),
            ),
            "tokens": to_list_array(
                np.concatenate(prefixes).view(np.int64),
                lengths_to_offsets([len(prefix) for prefix in prefixes]),
            ),
        }
        yield pa.record_batch(columns)


def _link_identical_sets(scratch: Scratch, sketches: DataFrame) -> DataFrame:
    """Return an edge from each duplicate to the first document with the same shingle set."""
    digests = sketches.filter(F.col("size") > 0).select("digest", "node")
    groups = digests.groupBy("digest").agg(
        F.min("node").alias("root"), F.count("*").alias("members")
    )
    members = scratch.join(
        digests, groups.filter(F.col("members") > 1), ["digest"], counted_in="members"
    )
    return members.filter(F.col("node") != F.col("root")).select("node", "root")


def _find_hot_tokens(scratch: Scratch, sketches: DataFrame) -> DataFrame:
    """Use a sample to find tokens frequent enough to cause skew. The relative threshold bounds the result size."""
    sample = sketches.sample(_SAMPLE_FRACTION, seed=0).select(
        F.explode("tokens").alias("token")
    )
    counts = scratch.stage(sample.groupBy("token").count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.filter(F.col("count") > max(1, total / _MAX_HOT_TOKENS)).select(
        "token"
    )


def _find_shared_tokens(
    scratch: Scratch, sketches: DataFrame, hot_tokens: DataFrame
) -> DataFrame:
    """Return, per ``node``, the ``shared`` tokens that also occur in other sketches, rarest first.

    A single shuffle by token computes document frequencies and attaches them to the postings. Hot tokens
    skip that shuffle: they are pre-aggregated map-side and their counts are broadcast. Both paths are exact.
    """
    postings = sketches.select("node", F.explode("tokens").alias("token"))
    doc_freq = F.count("*")
    hot_counts = (
        postings.join(F.broadcast(hot_tokens), "token", "left_semi")
        .groupBy("token")
        .agg(doc_freq.alias("holders"))
    )
    hot_counts = F.broadcast(scratch.stage(hot_counts))
    rare_postings = postings.join(hot_counts, "token", "left_anti").withColumn(
        "holders", doc_freq.over(Window.partitionBy("token"))
    )
    shared_postings = rare_postings.unionByName(
        postings.join(hot_counts, "token")
    ).filter(F.col("holders") > 1)
    return shared_postings.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("holders", "token")))["token"].alias(
            "shared"
        )
    )


def _contenders(
    scratch: Scratch, sketches: DataFrame, shared_tokens: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the candidate documents: those with shared tokens in their frequency-ordered ``prefix``.

    ``oddness`` is the fraction of a sketch's tokens that occur in no other sketch.
    """
    prefixes = scratch.stage(
        shared_tokens.join(
            sketches.select(
                "node", *ROW_KEY, "size", "spare", F.size("tokens").alias("sketched")
            ),
            "node",
        )
        .filter(F.size("shared") > F.col("spare"))
        .select(
            "node",
            *ROW_KEY,
            "size",
            (1 - F.size("shared") / F.col("sketched")).alias("oddness"),
            F.slice("shared", 1, F.size("shared") - F.col("spare")).alias("prefix"),
        )
    )
    fetched = scratch.join(
        texts, prefixes.select("node", *ROW_KEY), ROW_KEY, null_safe=True
    )
    return scratch.stage(
        fetched.select("node", "text")
        .dropDuplicates(["node"])
        .join(prefixes.drop(*ROW_KEY), "node")
    )


class _CandidateSearch:
    """Assigns candidates to bounded groups and returns the similarity edges found within them."""

    def __init__(
        self,
        scratch: Scratch,
        similarity: JaccardSimilarity,
        block_shingles: int,
        candidates: DataFrame,
    ):
        self._scratch = scratch
        self._similarity = similarity
        self._contenders = candidates.withColumn(
            "load", F.col("size") / block_shingles + 1 / _MEMBERS_PER_BLOCK
        )

    def meet_pivots(self) -> DataFrame:
        """Group candidates with their bucket pivots and return the edges found.

        If a pivot's candidates span several groups, each is assigned twice, which also connects those groups.
        """
        postings = self._postings(self._contenders)
        pivot = F.min(F.struct("oddness", "node"))["node"]
        pivots = postings.groupBy("bucket").agg(
            pivot.alias("pivot"), F.count("*").alias("members")
        )
        pairs = self._scratch.join(
            postings,
            pivots.filter(F.col("members") > 1),
            ["bucket"],
            counted_in="members",
        )
        pairs = (
            pairs.filter(F.col("node") != F.col("pivot"))
            .select("pivot", "node", "load")
            .distinct()
        )
        pairs = self._with_blocks(self._scratch.stage(pairs), "pivot")
        replicated = pairs.withColumn(
            "deal", F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2))))
        )
        group_key = F.struct(
            "pivot", "deal", F.pmod(F.xxhash64("node", "deal"), "blocks").alias("block")
        )
        assignments = replicated.select(
            group_key.alias("meeting"),
            F.explode(F.array("pivot", "node")).alias("node"),
        ).distinct()
        return self._meet(
            assignments.withColumns(
                {"side": F.lit(None).cast("int"), "label": F.col("node")}
            )
        )

    def meet_the_rest(self, components: DataFrame) -> DataFrame:
        """In each bucket, compare every block that has a member outside the largest component with all blocks."""
        postings = self._scratch.stage(self._open_postings(components))
        members = self._scratch.stage(self._place_in_blocks(postings))
        block_postings = self._scratch.join(
            postings, members.select("node", "block"), ["node"]
        )
        has_unmerged = F.bool_or(F.col("label") != F.col("leader")).alias("astray")
        bucket_blocks = self._scratch.stage(
            block_postings.groupBy("bucket", "block").agg(has_unmerged)
        )
        unmerged_blocks = bucket_blocks.filter("astray").select(
            "bucket", F.col("block").alias("stray_block")
        )
        pair = F.array_sort(F.array_distinct(F.array("block", "stray_block")))
        block_pairs = (
            self._scratch.join(bucket_blocks, unmerged_blocks, ["bucket"])
            .select(pair.alias("meeting"))
            .distinct()
        )
        sides = block_pairs.select(
            "meeting", F.posexplode("meeting").alias("side", "block")
        )
        sides = sides.withColumn("side", F.when(F.size("meeting") > 1, F.col("side")))
        return self._meet(self._scratch.join(sides, members, ["block"]))

    def _postings(self, candidates: DataFrame) -> DataFrame:
        """Explode candidates into buckets keyed by prefix token and size class.

        Each set is indexed under its own size class and those of smaller possible matches, so similar sets share one.
        """

        def size_class(size: Column) -> Column:
            return F.floor(F.log(size) / math.log(_SIZE_CLASS_RATIO))

        min_match_size = F.ceil(F.col("size") * self._similarity.percent / 100)
        size_classes = F.sequence(size_class(min_match_size), size_class(F.col("size")))
        exploded = candidates.withColumn("class", F.explode(size_classes)).withColumn(
            "token", F.explode("prefix")
        )
        return exploded.withColumn("bucket", F.xxhash64("token", "class")).drop(
            "text", "prefix", "token", "class", "size"
        )

    def _with_blocks(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``blocks``, the number of blocks needed to hold each key's rows."""
        block_counts = df.groupBy(key).agg(
            F.ceil(F.sum("load")).alias("blocks"), F.count("*").alias("members")
        )
        joined = self._scratch.join(
            df,
            block_counts.filter(F.col("blocks") > 1),
            [key],
            "left",
            counted_in="members",
        )
        return joined.drop("members").fillna({"blocks": 1})

    def _open_postings(self, components: DataFrame) -> DataFrame:
        """Return the postings of buckets that span several components, with the largest component as ``leader``."""
        labelled = self._scratch.join(
            self._contenders.drop("text", "oddness"), components, ["node"], "left"
        )
        labelled = labelled.withColumn("label", F.coalesce("root", "node")).drop("root")
        postings = self._postings(self._with_blocks(labelled, "label"))
        buckets = postings.groupBy("bucket").agg(
            F.max(F.struct("blocks", "label"))["label"].alias("leader"),
            F.count("*").alias("members"),
            (F.min("label") != F.max("label")).alias("open"),
        )
        return self._scratch.join(
            postings, buckets.filter("open"), ["bucket"], counted_in="members"
        )

    def _place_in_blocks(self, postings: DataFrame) -> DataFrame:
        """Assign each node to a block.

        Large components get dedicated blocks. Other nodes share blocks keyed by the ``leader`` of their largest bucket.
        """
        largest_bucket_leader = F.max(F.struct("members", "leader"))["leader"]
        members = postings.groupBy("node", "label", "load", "blocks").agg(
            largest_bucket_leader.alias("leader")
        )
        blocking_key = F.when(F.col("blocks") > 1, F.col("label")).otherwise(
            F.bitwise_not("leader")
        )
        members = self._with_blocks(
            members.withColumn("home", blocking_key).drop("blocks"), "home"
        )
        return members.select(
            "node",
            "label",
            F.xxhash64("home", F.pmod(F.xxhash64("node"), "blocks")).alias("block"),
        )

    def _meet(self, assignments: DataFrame) -> DataFrame:
        partitioned = (
            assignments.join(self._contenders, "node")
            .repartition("meeting")
            .sortWithinPartitions("meeting", "label")
        )
        rows = partitioned.select("meeting", "side", "label", "text", "prefix")
        return map_batches(
            rows, partial(link_meetings, self._similarity), "node long, root long"
        )


def _assign_component_ids(
    scratch: Scratch, sketches: DataFrame, components: DataFrame
) -> DataFrame:
    members = scratch.join(
        sketches.select("node", *ROW_KEY, "size"), components, ["node"], "left"
    )
    members = members.withColumn("root", F.coalesce("root", "node"))
    first_doc = F.min(doc_id_sort_key("text_hash", "node"))
    representatives = members.groupBy("root").agg(
        first_doc["doc_id"].alias("first_id"),
        first_doc["node"].alias("first_node"),
        F.count("*").alias("members"),
    )
    is_singleton = F.isnull("members")
    return scratch.join(
        members,
        representatives.filter(F.col("members") > 1),
        ["root"],
        "left",
        counted_in="members",
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(is_singleton, F.col("doc_id"))
        .otherwise(F.col("first_id"))
        .alias("component_id"),
        F.coalesce("members", F.lit(1)).alias("group_size"),
        (is_singleton | (F.col("node") == F.col("first_node"))).alias("kept"),
        "text_hash",
    )
