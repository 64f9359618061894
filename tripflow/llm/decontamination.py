"""Find training documents that contain benchmark passages, using a positional index of the corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.phrase_index import SLOT_KEY, PhraseIndex
from tripflow.llm.scratch import Scratch


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Build a temporary index of ``docs`` and run ``find_contamination_in_index`` on it."""
    with Scratch(docs.sparkSession, "index") as scratch:
        report = find_contamination_in_index(
            PhraseIndex.build(docs, scratch.new_path()), benchmark, **options
        )
        return Scratch(docs.sparkSession, "contamination").stage(report)


def find_contamination_in_index(
    index: PhraseIndex,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    min_percent: int = 5,
) -> DataFrame:
    """Check each indexed document for overlap with the benchmark items (``item_id``, ``text``).

    A word is a hit if it is part of a match for ``window`` consecutive words of an item, or for an
    entire shorter item. A document is ``contaminated`` if it has hits and they make up at least
    ``min_percent`` of its words. Also returns ``doc_id``, ``n_words``, ``n_hit``, the matched ``item_ids``
    (as sorted strings), the disjoint ``hit_spans`` (word offsets, end exclusive) and ``text_hash``.

    Documents with null or empty text are clean, and items with null or empty text never match.
    Duplicate documents are checked individually. Items that share an id count as one, and a null id
    is reported as an empty string. If the benchmark is empty, every document is clean.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("phrase_id"),
        "text",
    )
    prior_window = (
        Window.partitionBy(*SLOT_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = prior_window.rowsBetween(Window.unboundedPreceding, 0)
    is_span_start = F.coalesce(
        F.col("start") > F.max("end").over(prior_window), F.lit(True)
    )
    spans = (
        index.search(items, window, slop)
        .withColumn("opens_span", is_span_start)
        .withColumn("span", F.count_if("opens_span").over(running_window))
        .groupBy(*SLOT_KEY, "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.collect_set("phrase_id").alias("item_ids"),
        )
    )
    hits = spans.groupBy(*SLOT_KEY).agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("hit_spans"),
    )
    is_contaminated = 100 * F.col("n_hit") >= min_percent * F.col("n_words")
    return (
        index.documents()
        .join(hits, list(SLOT_KEY), "left")
        .select(
            "doc_id",
            "n_words",
            F.zeroifnull("n_hit").alias("n_hit"),
            F.coalesce(is_contaminated, F.lit(False)).alias("contaminated"),
            *[
                F.coalesce(name, F.array()).alias(name)
                for name in ("item_ids", "hit_spans")
            ],
            "text_hash",
        )
    )
