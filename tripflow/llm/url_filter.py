"""Classify URLs against any number of allow and block rules using a sort-merge range join.

Reversing the labels of ``www.example.com`` gives the key ``com.example.www.``, so a host and its
subdomains form a contiguous interval of keys with a common prefix. URLs and rules are partitioned
into the same key ranges and sorted together. A single sweep over each range maintains a stack of
the hosts whose intervals contain the current key. Neither side is broadcast, and a hot host is
split across multiple ranges.
"""

import string
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.tasks import Batches, map_batches, iter_rows
from tripflow.operators.joins import salt_count

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_VERDICTS = ("allow", "block")
_RANGES_PER_TASK = 4
_MAX_RANGES = 1 << 14
_SAMPLES_PER_RANGE = 16
_SPLITTER_CHARS = 255
# URLs use a non-negative hash as their tiebreaker, so rules sort before URLs with the same key.
_RULE_TIEBREAKER = -1
_EVENTS_SCHEMA = (
    "key string, tie long, page_id long, host string, path string, verdict string"
)

_SortKey = tuple[str, int]


class _RuleMatch(NamedTuple):
    """A matching rule. The match that compares greatest takes precedence."""

    length: int
    host_length: int
    verdict: str
    rule: str | None


@dataclass
class _ActiveHostRules:
    """The rules for a host whose key interval contains the current sweep position."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = verdict
        self.path_lengths.add(len(path))

    def matches(self, path: str) -> Iterable[_RuleMatch]:
        for length in self.path_lengths:
            if verdict := self.verdicts.get(path[:length]):
                rule = self.host + path[:length]
                yield _RuleMatch(len(rule), len(self.host), verdict, rule)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small list of ``(verdict, host, path)`` tuples."""
    schema = pa.schema(dict.fromkeys(["verdict", "host", "path"], pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, rule)) for rule in rules], schema)
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each page (``page_id``, ``url``).

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``. A
    rule (``verdict``, ``host``, ``path``) matches URLs on its host or any subdomain by path prefix.
    The longest rule takes precedence, then the longest host, then ``block``. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Duplicate
    pages and null ids are classified normally. A rule without a host is ignored, one without a path
    matches every path, and an unknown verdict raises an error. Extra input columns are ignored.
    """
    if default not in _VERDICTS:
        raise ValueError(f"the default verdict must be one of {', '.join(_VERDICTS)}")
    events = _build_url_events(pages).unionByName(
        _build_rule_events(rules), allowMissingColumns=True
    )
    with_ranges = map_batches(
        events,
        partial(_assign_ranges, _choose_splitters(events)),
        f"{_EVENTS_SCHEMA}, first int, last int",
    )
    with_ranges = with_ranges.withColumn(
        "range", F.explode(F.sequence("first", "last"))
    ).drop("first", "last")
    sorted_events = with_ranges.repartition("range").sortWithinPartitions(
        "range", "key", "tie"
    )
    schema = "page_id long, host string, path string, rule string, verdict string"
    return map_batches(sorted_events, partial(_sweep_events, default), schema)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host() -> Column:
    return F.concat(
        F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(".")
    ).alias("key")


def _build_url_events(pages: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed_urls = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    tiebreaker = F.shiftrightunsigned(
        F.xxhash64("page_id", "path", F.spark_partition_id()), 1
    )
    return parsed_urls.select(_reversed_host(), tiebreaker.alias("tie"), "*")


def _build_rule_events(rules: DataFrame) -> DataFrame:
    verdict_error = F.raise_error(
        F.concat_ws(": ", F.lit("a rule's verdict must be allow or block"), "verdict")
    )
    normalized = rules.filter(F.col("host") != "").select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        F.when(F.col("verdict").isin(*_VERDICTS), F.col("verdict"))
        .otherwise(verdict_error)
        .alias("verdict"),
    )
    deduplicated = normalized.groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")
    )
    return deduplicated.select(
        _reversed_host(), F.lit(_RULE_TIEBREAKER).cast("long").alias("tie"), "*"
    )


def _choose_splitters(events: DataFrame) -> list[_SortKey]:
    """Choose range boundaries from the quantiles of a bounded sample. They affect load balancing only."""
    num_ranges = min(_MAX_RANGES, _RANGES_PER_TASK * salt_count(events.sparkSession))
    fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(1, events.count()))
    sample = events.sample(fraction, seed=0).select(
        F.substring("key", 1, _SPLITTER_CHARS), "tie"
    )
    return sorted(map(tuple, sample.collect()))[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _assign_ranges(splitters: Sequence[_SortKey], batches: Batches) -> Batches:
    """Add the first and last range index of each event.

    A URL belongs to one range, while a rule spans its host's whole key interval. The interval's
    upper bound is the key with its trailing ``.`` replaced by ``/``, the next ASCII character.
    """
    for batch in batches:
        first, last = [], []
        for key, tiebreaker in zip(batch["key"].to_pylist(), batch["tie"].to_pylist()):
            first.append(bisect_right(splitters, (key, tiebreaker)))
            last.append(
                bisect_right(splitters, (key[:-1] + "/",))
                if tiebreaker == _RULE_TIEBREAKER
                else first[-1]
            )
        with_first = batch.append_column("first", pa.array(first, pa.int32()))
        yield with_first.append_column("last", pa.array(last, pa.int32()))


def _sweep_events(default: str, batches: Batches) -> Batches:
    stack: list[_ActiveHostRules] = []
    current_range = None
    for batch in batches:
        best_matches = []
        for event in iter_rows([batch]):
            while stack and (
                event["range"] != current_range
                or not event["key"].startswith(stack[-1].key)
            ):
                stack.pop()
            current_range = event["range"]
            if event["tie"] != _RULE_TIEBREAKER:
                matches = (
                    match
                    for host_rules in stack
                    for match in host_rules.matches(event["path"])
                )
                best_matches.append(
                    max(matches, default=_RuleMatch(0, 0, default, None))
                )
                continue
            if not stack or stack[-1].key != event["key"]:
                stack.append(_ActiveHostRules(event["key"], event["host"]))
            stack[-1].add(event["path"], event["verdict"])
        urls = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        urls = urls.append_column(
            "rule", pa.array([match.rule for match in best_matches], pa.string())
        )
        yield urls.append_column(
            "verdict", pa.array([match.verdict for match in best_matches], pa.string())
        )
