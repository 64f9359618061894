"""Streaming exact deduplication of documents, using only DataFrame functions.

A streaming aggregation in RocksDB keeps one state entry per digest, with no expiry: the id and locator
(file and row) of the first document with that digest. A later document with the same digest is a hit.
Both texts are then fetched by locator and compared in full, so hash collisions never merge different
texts. Each batch appends its decisions to a ledger and reads only the files it needs.

Texts are compared after collapsing each run of ASCII whitespace to a single space.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripflow.llm.documents import doc_id_sort_key, text_hash, select_texts
from tripflow.llm.scratch import Scratch
from tripflow.operators.joins import salt_count
from tripflow.session import derive_session
from tripflow.sources.filesystem import join_path, list_names, literal_path
from tripflow.sources.sinks import empty_table, is_finished, write_table
from tripflow.streaming.feeds import read_parquet_stream, start

Digest = Callable[[Column], Column]

_SOURCE_SCHEMA = "doc_id long, text string"
# ``unique_in`` is the document's batch id, set only if its digest was still unique at the end of that batch.
_LEDGER = "doc_id long, text_hash long, digest string, file string, row long, first_id long, variant string, unique_in long"
_LOCATOR_COLUMNS = ("file", "row")
_HITS_PER_SALT = 64
_SALTS_PER_TASK = 8
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.maxMemoryUsageMB": 256,
}


def sha256_hex(text: Column) -> Column:
    """Return the hex-encoded SHA-256 of the text. This is the default digest."""
    return F.sha2(text, 256)


def start_dedup_stream(
    spark: SparkSession,
    source: str,
    state_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    digest: Digest = sha256_hex,
) -> StreamingQuery:
    """Start ingesting the Parquet files under ``source``, on a trigger interval or else until all are processed.

    A later run with the same ``state_dir`` resumes where this one stopped. Source files must not be
    moved or modified, because the state references their rows.
    """
    session = derive_session(
        spark, _STATE_SETTINGS | {f"{_STATE_STORE}.unloadOnCommit": every is None}
    )
    stream = read_parquet_stream(session, source, _SOURCE_SCHEMA, files_per_batch)
    new_docs = stream.select(
        "doc_id",
        text_hash(),
        digest(_normalize_text()).alias("digest"),
        *_locator_columns(),
    )
    # All rows in a batch share a timestamp, even on replay, so a digest's first document never changes.
    first_doc = F.min(
        F.struct(
            F.col("batch_time"), doc_id_sort_key(*_LOCATOR_COLUMNS).alias("document")
        )
    )["document"]
    state_entries = (
        new_docs.withColumn("batch_time", F.current_timestamp())
        .groupBy("digest")
        .agg(first_doc.alias("first"), F.count("*").alias("seen"))
        .filter(F.col("seen") > 1)
    )
    combined = new_docs.unionByName(state_entries, allowMissingColumns=True)
    return start(
        combined,
        partial(_write_batch, spark, state_dir, digest),
        state_dir,
        every,
        "update",
    )


def read_decisions(spark: SparkSession, state_dir: str) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``text_hash`` per ingested document.

    Among duplicates, the row with the smallest id is kept, regardless of batch; null ids sort last.
    Exactly one row per group is kept, even if that row is repeated. Null and empty texts form one
    group. Very long texts are compared in full. Empty input returns an empty result.
    """
    batches = list_names(spark, join_path(state_dir, "ledger"))
    if batches and not is_finished(spark, join_path(state_dir, "ledger", batches[-1])):
        batches.pop()
    batch_paths = [join_path(state_dir, "ledger", name) for name in batches]
    ledger = (
        spark.read.schema(_LEDGER).parquet(*batch_paths)
        if batch_paths
        else empty_table(spark, _LEDGER)
    )
    # Unique rows from the latest batch are still unique and skip the shuffle. Older rows may now have duplicates.
    is_known_unique = F.col("unique_in").eqNullSafe(max(map(int, batches), default=0))
    candidates = ledger.filter(~is_known_unique)
    group_keys = ["digest", "first_id", "variant"]
    duplicate_groups = (
        candidates.groupBy(*group_keys)
        .agg(
            F.min(doc_id_sort_key(*_LOCATOR_COLUMNS)).alias("keep"),
            F.count("*").alias("members"),
        )
        .filter(F.col("members") > 1)
        .select(
            *group_keys,
            "members",
            *[
                F.col("keep")[name].alias(f"keep_{name}")
                for name in ("doc_id", *_LOCATOR_COLUMNS)
            ],
        )
    )
    is_singleton = F.isnull("members")
    return (
        Scratch(spark, "copies")
        .join(
            candidates,
            duplicate_groups,
            group_keys,
            "left",
            null_safe=True,
            counted_in="members",
        )
        .unionByName(ledger.filter(is_known_unique), allowMissingColumns=True)
        .select(
            "doc_id",
            F.when(is_singleton, F.col("doc_id"))
            .otherwise(F.col("keep_doc_id"))
            .alias("keep_id"),
            F.coalesce("members", F.lit(1)).alias("group_size"),
            (is_singleton | _matches_locator("keep")).alias("kept"),
            "digest",
            "text_hash",
        )
    )


def find_duplicates_in_files(
    spark: SparkSession, source: str, digest: Digest = sha256_hex
) -> DataFrame:
    """Ingest all Parquet files under ``source`` with fresh state and return the result of ``read_decisions``."""
    state_dir = Scratch(spark, "digests").new_path()
    start_dedup_stream(spark, source, state_dir, digest=digest).awaitTermination()
    return read_decisions(spark, state_dir)


def find_duplicates(docs: DataFrame, digest: Digest = sha256_hex) -> DataFrame:
    """Write the texts of ``docs`` to temporary files and run ``find_duplicates_in_files`` on them."""
    with Scratch(docs.sparkSession, "inbox") as scratch:
        staging_path = scratch.new_path()
        scratch.write(select_texts(docs), staging_path)
        return find_duplicates_in_files(docs.sparkSession, staging_path, digest)


def _normalize_text() -> Column:
    """Collapse ASCII whitespace runs to one space. The regex skips single spaces, by far the most common case."""
    return F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " "
    )


def _locator_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    ]


def _matches_locator(prefix: str) -> Column:
    return (F.col("file") == F.col(f"{prefix}_file")) & (
        F.col("row") == F.col(f"{prefix}_row")
    )


def _write_batch(
    spark: SparkSession, state_dir: str, digest: Digest, batch: DataFrame, number: int
) -> None:
    """Write a micro-batch's deduplication decisions to the ledger.

    ``batch`` contains the new documents, plus the updated state entries of digests seen more than once.
    """
    with Scratch(spark, "batch") as scratch:
        batch = scratch.stage(batch)
        new_docs = batch.filter(F.isnull("seen")).drop("first", "seen")
        first_doc_cols = [
            F.col("first")[name].alias(f"first_{name}")
            for name in ("doc_id", *_LOCATOR_COLUMNS)
        ]
        state_entries = batch.filter(F.isnotnull("seen")).select(
            "digest", "seen", *first_doc_cols
        )
        joined = scratch.join(
            new_docs, state_entries, ["digest"], "left", counted_in="seen"
        )
        # Materialize this join: it is reused, and shuffles the whole batch if there are too many entries to broadcast.
        joined = scratch.stage(
            joined.withColumn("hit", F.isnotnull("seen") & ~_matches_locator("first"))
        )
        decisions = joined.withColumn("variant", F.lit(None).cast("string"))
        hits = joined.filter("hit")
        files = [
            name
            for (name,) in hits.select(F.explode(F.array("file", "first_file")))
            .distinct()
            .collect()
        ]
        if files:
            source_docs = spark.read.schema(_SOURCE_SCHEMA).parquet(
                *map(literal_path, files)
            )
            decisions = scratch.join(
                joined,
                _find_hash_collisions(scratch, hits, source_docs, digest),
                _LOCATOR_COLUMNS,
                "left",
            )
        first_id = F.when(F.col("hit"), F.col("first_doc_id")).otherwise(
            F.col("doc_id")
        )
        unique_in = F.when(F.isnull("seen"), F.lit(number).cast("long"))
        decisions = decisions.withColumns(
            {"first_id": first_id, "unique_in": unique_in}
        )
        ledger = decisions.select(StructType.fromDDL(_LEDGER).names)
        write_table(
            ledger, join_path(state_dir, "ledger", f"{number:012d}"), overwrite=True
        )


def _find_hash_collisions(
    scratch: Scratch, hits: DataFrame, source_docs: DataFrame, digest: Digest
) -> DataFrame:
    """Return the locator and text (as ``variant``) of each hit whose text differs from its digest's first text.

    Fetched texts are rehashed rather than joined back to their hits, so grouping them by digest takes one shuffle.
    """
    hit_counts = scratch.stage(
        hits.groupBy("digest", "first_file", "first_row").agg(
            F.count("*").alias("hits")
        )
    )
    first_locators = hit_counts.select(
        "digest", *[F.col(f"first_{name}").alias(name) for name in _LOCATOR_COLUMNS]
    )
    locators = hits.select(*_LOCATOR_COLUMNS).unionByName(
        first_locators.select(*_LOCATOR_COLUMNS)
    )
    fetched = scratch.fetch(
        source_docs.select(*_locator_columns(), "text"), locators, _LOCATOR_COLUMNS
    ).withColumn("text", _normalize_text())
    rows = fetched.withColumn("digest", digest(F.col("text"))).unionByName(
        first_locators, allowMissingColumns=True
    )
    window = Window.partitionBy("digest", "part")
    # Each window partition has one row with null text, which carries the first document's locator.
    first_doc_cols = {
        f"first_{name}": F.max(F.when(F.isnull("text"), F.col(name))).over(window)
        for name in _LOCATOR_COLUMNS
    }
    original_text = F.max(F.when(_matches_locator("first"), F.col("text"))).over(window)
    compared = (
        _salt_hot_keys(rows, hit_counts)
        .withColumns(first_doc_cols)
        .withColumn("original", original_text)
    )
    return compared.filter(F.col("text") != F.col("original")).select(
        *_LOCATOR_COLUMNS, F.col("text").alias("variant")
    )


def _salt_hot_keys(rows: DataFrame, hit_counts: DataFrame) -> DataFrame:
    """Add a ``part`` salt to spread hot digests across tasks, replicating the first document's rows to every salt.

    Only the top ``limit`` digests are salted, which bounds the broadcast. Any other has under 1/``limit`` of the hits.
    """
    limit = _SALTS_PER_TASK * salt_count(rows.sparkSession)
    hot_keys = (
        hit_counts.filter(F.col("hits") > _HITS_PER_SALT)
        .orderBy(F.desc("hits"), "digest")
        .limit(limit)
    )
    n_salts = F.least(
        F.ceil(F.coalesce("hits", F.lit(1)) / _HITS_PER_SALT), F.lit(limit)
    )
    row_salt = F.array(F.pmod(F.xxhash64(*_LOCATOR_COLUMNS), n_salts))
    salt = F.explode(
        F.when(_matches_locator("first"), F.sequence(F.lit(0), n_salts - 1)).otherwise(
            row_salt
        )
    )
    return rows.join(F.broadcast(hot_keys), "digest", "left").select(
        *rows.columns, salt.alias("part")
    )
