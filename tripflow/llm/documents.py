"""Select the document columns that operators need, and filter documents by the operators' decisions."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.scratch import Scratch

ROW_KEY = ("doc_id", "text_hash")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (with nulls replaced by empty strings) and ``extra_cols``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish rows that share an id."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text_hash"
    )


def doc_id_sort_key(*tie_breakers: str) -> Column:
    """Return a struct that orders rows by ``doc_id``, nulls last, and then by the given columns."""
    return F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", *tie_breakers)


def filter_by_decisions(
    docs: DataFrame, decisions: DataFrame, predicate: Column
) -> DataFrame:
    """Return the rows of ``docs``, with all their columns, whose decision satisfies ``predicate``.

    ``decisions`` has one row per document. Rows with the same id and text are indistinguishable,
    so if their decisions differ, one of them is kept. The join uses only the keys of rejected
    rows, which avoids shuffling the texts as long as few rows are rejected.
    """
    scratch = Scratch(docs.sparkSession, "losses")
    counts = decisions.groupBy(*ROW_KEY).agg(
        F.count("*").alias("rows"), F.count_if(predicate).alias("staying")
    )
    rejected_keys = scratch.stage(counts.filter(F.col("staying") < F.col("rows")))
    keyed_docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_hash(),
        F.struct("*").alias("row"),
    )
    join = partial(
        scratch.join, keyed_docs, keys=ROW_KEY, null_safe=True, counted_in="rows"
    )
    deduplicated = join(
        rejected_keys.filter(F.col("staying") > 0), how="left_semi"
    ).dropDuplicates(list(ROW_KEY))
    return (
        join(rejected_keys, how="left_anti").unionByName(deduplicated).select("row.*")
    )
