"""Detect personal data (PII) with regexes and context patterns, using only DataFrame functions.

Validated email addresses, IP addresses, card numbers and phone numbers serve as seeds. A mention's
context patterns are the one or two words before or after it. Patterns and their adjacent values
form a bipartite graph that is scored iteratively: a pattern is trusted if known values support it
and it rarely occurs next to an ordinary word. Other identifiers next to it then become known values
and propagate damped support to their other patterns. For example, ``reach me at`` can reveal
usernames that no seed regex matches, while ``the`` never becomes trusted.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.documents import ROW_KEY, text_hash, select_texts
from tripflow.llm.scratch import Scratch

IDENTIFIER_KIND = "identifier"

# Regexes for seeds and candidate identifiers. Lookbehinds and possessive quantifiers find the same
# leftmost matches as the plain expressions, in linear time and constant stack space.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    IDENTIFIER_KIND: r"(?<![\w@])(?<![\w@][./-])(?:[A-Za-z]++[./-]?+)*+[0-9_@](?:[./-]?+[\w@])*+",
}
# Keywords indicating that the following identifier is private, even if they never precede a seed.
CONTEXT_KEYWORDS = (
    "account",
    "api key",
    "passport",
    "password",
    "secret",
    "token",
    "user id",
    "username",
)

# Prefilter: each regex runs only on texts that contain its required substring.
_REQUIRED_SUBSTRINGS = {
    "email": "@",
    "ip": ".",
    "card": "",
    "phone": "+",
    IDENTIFIER_KIND: "",
}
_IP_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPAN_SORT_FIELDS = ("start", "end", "kind")
_CHAR_BYTES = 4
_CONTEXT_CHARS = 64
_DAMPING = 0.9
_KEYWORD_SUPPORT = 5.0
_PHRASE_HASH_BUCKETS = 1 << 20


def find_personal_data(
    docs: DataFrame,
    seeds: Sequence[str] = (),
    keywords: Sequence[str] = CONTEXT_KEYWORDS,
    min_confidence: float = 0.7,
    rounds: int = 3,
) -> DataFrame:
    """Return ``doc_id``, PII ``spans`` (``kind``, ``start``, ``end``) and ``text_hash`` for each document.

    Offsets are in code points, end exclusive. Spans are sorted by kind in ``PII_PATTERNS`` order, then
    by start. Each kind is matched independently, leftmost and without overlap; matches that fail
    validation are dropped. Spans of kind ``identifier`` never overlap other spans and cover the extra
    values listed in ``seeds`` and the tokens next to a trusted pattern. Patterns in ``keywords`` (one or
    two lowercase words) start with the support of a few seeds but must meet the same precision threshold.

    Null or empty texts have no spans, and long texts are not truncated. Duplicate rows get the same
    spans, and each distinct value counts once toward a pattern's support. Empty input gives empty
    output, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = select_texts(docs, text_hash())
    with Scratch(spark, "mentions") as scratch:
        is_seed = (F.col("kind") != IDENTIFIER_KIND) | F.col("value").isin(list(seeds))
        mentions = scratch.stage(
            _extract_mentions(texts).withColumn("is_seed", is_seed)
        )
        contexts = (
            mentions.select("*", F.inline(_context_patterns()))
            .filter(F.isnotnull("phrase"))
            .drop("before", "after")
        )
        trusted = _learn_trusted_patterns(
            scratch, texts, contexts, keywords, min_confidence, rounds
        )
        discovered = scratch.join(
            contexts.filter(~F.col("is_seed")), trusted, ["side", "phrase"]
        )

        span_cols = ["kind", "start", "end"]
        matches = (
            mentions.filter("is_seed")
            .select(*ROW_KEY, *span_cols)
            .union(discovered.select(*ROW_KEY, *span_cols))
        )
        ranked = F.struct(
            F.array_position(F.lit(list(PII_PATTERNS)), F.col("kind")),
            F.struct(*span_cols).alias("span"),
        )
        spans = matches.groupBy(*ROW_KEY).agg(
            F.sort_array(F.collect_set(ranked))["span"].alias("spans")
        )
        return Scratch(spark, "spans").stage(_join_spans_to_documents(texts, spans))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[kind]``. Overlapping spans are merged under the first span's label.

    Returns null if the text or span list is null. Runtime is linear in the text length regardless of
    the number of spans, because the text is sliced as fixed-width UTF-32, which allows random access.
    """
    ordered = F.sort_array(
        F.transform(
            spans,
            lambda span: F.struct(
                *[span[name].alias(name) for name in _SPAN_SORT_FIELDS]
            ),
        )
    )
    # With ends sorted independently, a span overlaps none of the n earlier spans if n ends are at or before its start.
    ends = F.array_prepend(
        F.sort_array(F.transform(spans, lambda span: span["end"])), 0
    )
    inputs = F.struct(
        F.encode(text, "UTF-32").alias("wide"),
        ordered.alias("spans"),
        ends.alias("ends"),
    )

    def replace_spans(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            encoded = F.substr(
                inputs["wide"], _CHAR_BYTES * start + 1, _CHAR_BYTES * (end - start)
            )
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), encoded), "UTF-32")

        def render_gap_and_label(span: Column, index: Column) -> Column:
            prev_end = F.get(inputs["ends"], index)
            labelled = F.concat(
                slice_text(prev_end, span["start"]),
                F.lit("["),
                span["kind"],
                F.lit("]"),
            )
            return F.when(span["start"] >= prev_end, labelled)

        suffix = slice_text(F.element_at(inputs["ends"], -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(inputs["spans"], render_gap_and_label), ""), suffix
        )

    # Wrap the inputs in a single-element array so they are evaluated once rather than per span.
    return F.when(F.size(spans) == 0, text).otherwise(
        F.transform(F.array(inputs), replace_spans)[0]
    )


def _join_spans_to_documents(texts: DataFrame, spans: DataFrame) -> DataFrame:
    join_key = F.struct(*ROW_KEY).alias("key")
    joined = texts.select(join_key).join(spans.select(join_key, "spans"), "key", "left")
    return joined.select(
        "key.doc_id", F.coalesce("spans", F.array()).alias("spans"), "key.text_hash"
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return validated regex matches with their offsets and surrounding context.

    Splitting a text on the matches gives the gaps between them, and a running sum of lengths gives the
    offsets. Rows with the same id and text are deduplicated and counted in ``copies``.
    """

    def extract_matches(kind: str) -> Column:
        values = F.when(
            F.col("text").contains(_REQUIRED_SUBSTRINGS[kind]),
            F.regexp_extract_all("text", F.lit(PII_PATTERNS[kind]), 0),
        )
        return F.struct(F.lit(kind).alias("kind"), values.alias("value"))

    gaps = F.coalesce(
        *[
            F.when(F.col("kind") == kind, F.split("text", regex))
            for kind, regex in PII_PATTERNS.items()
        ]
    )
    matches = (
        texts.filter(F.col("text").rlike("[0-9_@]"))
        .select("*", F.inline(F.array(*map(extract_matches, PII_PATTERNS))))
        .filter(F.size("value") > 0)
        .select(
            *ROW_KEY,
            "kind",
            F.posexplode(F.arrays_zip(gaps.alias("gap"), "value")).alias(
                "step", "piece"
            ),
        )
        .groupBy(
            *ROW_KEY,
            "kind",
            "step",
            F.col("piece.value").alias("value"),
            F.length("piece.gap").alias("skipped"),
            F.left("piece.gap", F.lit(_CONTEXT_CHARS)).alias("gap_start"),
            F.right("piece.gap", F.lit(_CONTEXT_CHARS)).alias("before"),
        )
        .agg(F.count("*").alias("copies"))
    )
    match_window = Window.partitionBy(*ROW_KEY, "kind").orderBy("step")
    end = F.sum(F.col("skipped") + F.length("value")).over(match_window)
    with_offsets = matches.repartition(*ROW_KEY).withColumns(
        {
            "start": end - F.length("value"),
            "end": end,
            "after": F.lead("gap_start").over(match_window),
        }
    )
    valid = with_offsets.filter(_is_valid_match(F.col("kind"), F.col("value")))
    return _drop_seed_overlaps(valid).drop("step", "skipped", "gap_start")


def _is_valid_match(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(rf"^{_IP_OCTET}(?:\.{_IP_OCTET}){{3}}$"))
        .when(
            kind == "card",
            F.when(
                F.length(digits).between(13, 19), F.call_function("luhn_check", digits)
            ),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(F.length(value) >= 5)
    )


def _drop_seed_overlaps(mentions: DataFrame) -> DataFrame:
    """Drop candidate identifiers that overlap a seed, such as the last digits of a phone number."""
    is_seed = F.col("kind") != IDENTIFIER_KIND

    def aggregate_seeds(
        agg_fn: Callable[[Column], Column], col_name: str, order: Column
    ) -> Column:
        return agg_fn(F.when(is_seed, F.col(col_name))).over(
            Window.partitionBy(*ROW_KEY).orderBy(order)
        )

    overlaps_previous = aggregate_seeds(F.max, "end", F.asc("start")) > F.col("start")
    overlaps_next = aggregate_seeds(F.min, "start", F.desc("start")) < F.col("end")
    flagged = mentions.withColumn(
        "overlaps", F.coalesce(overlaps_previous | overlaps_next, F.lit(False))
    )
    return flagged.filter(is_seed | ~F.col("overlaps")).drop("overlaps")


def _context_words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _bigram(first: Column, second: Column) -> Column:
    return F.concat(first, F.lit(" "), second)


def _context_patterns() -> Column:
    """Return the ``side`` and ``phrase`` of a mention's four patterns. The phrase is null if words are missing."""
    previous = [
        F.try_element_at(_context_words("before"), F.lit(index)) for index in (-2, -1)
    ]
    following = [
        F.try_element_at(_context_words("after"), F.lit(index)) for index in (1, 2)
    ]
    phrases = {
        "before": [previous[1], _bigram(*previous)],
        "after": [following[0], _bigram(*following)],
    }
    return F.array(
        *[
            F.struct(F.lit(side).alias("side"), phrase.alias("phrase"))
            for side in phrases
            for phrase in phrases[side]
        ]
    )


def _learn_trusted_patterns(
    scratch: Scratch,
    texts: DataFrame,
    contexts: DataFrame,
    keywords: Sequence[str],
    min_confidence: float,
    rounds: int,
) -> DataFrame:
    """Return the patterns whose confidence, ``precision * support / (support + 1)``, is at least ``min_confidence``.

    Precision (the ``purity`` column) is the fraction of a phrase's occurrences that are next to a mention.
    Support is the sum of the scores of the pattern's distinct values: 1 for a seed, otherwise the damped
    confidence of the value's best pattern.
    """
    pattern_key = ["side", "phrase"]
    edges = scratch.stage(
        contexts.groupBy(*pattern_key, "value").agg(
            F.sum("copies").alias("uses"), F.bool_or("is_seed").alias("is_seed")
        )
    )
    totals = edges.groupBy(*pattern_key).agg(
        F.sum("uses").alias("uses"), F.count("*").alias("values")
    )
    candidates = scratch.stage(
        totals.filter(F.col("values") / (F.col("values") + 1) >= min_confidence)
    )
    precision = F.least(F.lit(1.0), F.col("uses") / F.col("occurrences")).alias(
        "purity"
    )
    stats = candidates.join(_count_phrases(texts, candidates), "phrase").select(
        *pattern_key, "values", precision
    )
    high_precision = stats.filter(F.col("purity") >= min_confidence)
    graph = scratch.stage(
        scratch.join(edges, high_precision, pattern_key, counted_in="values")
    )

    def select_trusted(scored_edges: DataFrame) -> DataFrame:
        prior = F.when(
            (F.col("side") == "before") & F.col("phrase").isin(list(keywords)),
            _KEYWORD_SUPPORT,
        ).otherwise(0)
        support = prior + F.sum(F.when(F.col("is_seed"), 1.0).otherwise(F.col("score")))
        confidence = (F.first("purity") * support / (support + 1)).alias("confidence")
        return (
            scored_edges.groupBy(*pattern_key)
            .agg(confidence)
            .filter(F.col("confidence") >= min_confidence)
        )

    trusted = select_trusted(graph.withColumn("score", F.lit(0.0)))
    score = (_DAMPING * F.max("confidence")).alias("score")
    for _ in range(1, rounds):
        scores = scratch.join(graph, trusted, pattern_key).groupBy("value").agg(score)
        trusted = select_trusted(scratch.join(graph, scores, ["value"], "left"))
    return trusted


def _count_phrases(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the corpus-wide ``occurrences`` of each candidate ``phrase``.

    Phrases are prefiltered against a set of hash buckets, which bounds the size of the broadcast.
    Hash collisions may add a few other phrases to the result.
    """
    bucket = F.pmod(F.xxhash64("phrase"), F.lit(_PHRASE_HASH_BUCKETS)).alias("slot")
    words = texts.select(F.explode(F.array(_context_words("text"))).alias("words"))
    word_pairs = F.arrays_zip(
        F.col("words").alias("word"), F.slice("words", 2, F.size("words")).alias("next")
    )
    phrases = words.select(F.inline(word_pairs)).select(
        F.explode(F.array("word", _bigram(F.col("word"), F.col("next")))).alias(
            "phrase"
        )
    )
    filtered = phrases.select("phrase", bucket).join(
        F.broadcast(candidates.select(bucket).distinct()), "slot", "left_semi"
    )
    return filtered.groupBy("phrase").agg(F.count("*").alias("occurrences"))
