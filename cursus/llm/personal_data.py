"""PII detection and redaction using rules and context patterns bootstrapped from their matches.

Rules detect email addresses, IP addresses, card numbers and phone numbers. These matches seed the
bootstrap: their preceding words become lexical patterns, patterns and extracted instances are
scored against each other iteratively, and the reliable patterns detect identifiers the rules miss.

Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cursus.llm.context_patterns import (
    BootstrapConfig,
    extract_preceding_patterns,
    learn_reliable_patterns,
)
from cursus.llm.frames import read_table, split_by_bloom_filter
from cursus.operators.joins import lookup, salted_join, make_unique_column_name
from cursus.runtime.scratch import materialize, materialize_result


@dataclass(frozen=True)
class DetectionRule:
    """Detects leftmost ``pattern`` matches that pass ``accepts``, in texts that match ``hint``."""

    kind: str
    hint: str
    pattern: str
    accepts: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _passes_luhn(match: Column) -> Column:
    def to_luhn_value(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 0, digit).otherwise(doubled).cast("int")

    reversed_digits = F.regexp_extract_all(F.reverse(match), F.lit("[0-9]"), 0)
    checksum = F.aggregate(
        F.transform(reversed_digits, to_luhn_value), F.lit(0), lambda acc, x: acc + x
    )
    return F.length(_extract_digits(match)).between(16, 19) & (checksum % 10 == 0)


# The lookbehinds and possessive quantifiers do not change the matches. They keep matching linear
# and prevent stack overflows on very long runs of letters or digits.
RULES = (
    DetectionRule(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
    ),
    DetectionRule(
        "ip",
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
    ),
    DetectionRule("card", "[0-9]", "[0-9](?:[ -]?[0-9])++", _passes_luhn),
    DetectionRule(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(8, 15),
    ),
)
# Candidates for the learned patterns: grouped digits, or a token containing a digit or an at sign.
CANDIDATE_RULE = DetectionRule(
    "identifier",
    "[0-9@]",
    r"(?<![A-Za-z0-9])(?:[+(]?[0-9]++(?:[ ().-]{1,2}[0-9]++)++(?![A-Za-z])"
    r"|(?=[A-Za-z._/+-]{0,64}+[0-9@])@?[A-Za-z0-9]++(?:[._/@+-][A-Za-z0-9]++)*+)",
    lambda match: F.length(match) >= 6,
)
PII_TYPES = tuple(rule.kind for rule in (*RULES, CANDIDATE_RULE))

_CONTEXT_CHARACTERS = 80


def with_personal_data(
    rows: DataFrame,
    text: str = "text",
    *,
    id_column: str = "doc_id",
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add a ``spans`` column with the ``(kind, start, end)`` of all PII detected in the full text.

    Offsets are in code points and end-exclusive. Spans are ordered by ``PII_TYPES``, then by start
    offset. Spans from different rules may overlap. Spans from learned patterns have the kind
    ``identifier`` and never overlap another span.

    Null or empty texts have no spans, and identical texts have identical spans. Ids are only used
    to salt duplicate texts across tasks, and may be null or duplicated. All rows are preserved, so
    empty input returns an empty result. An existing ``spans`` column is replaced; others are kept.
    """
    rank = F.array_position(F.lit(list(PII_TYPES)), F.col("kind")).alias("rank")
    sorted_spans = F.array_sort(F.collect_list(F.struct(rank, "kind", "start", "end")))
    summary = F.transform(sorted_spans, lambda span: span.dropFields("rank"))
    rows, summary_column = _with_span_summary(rows, text, id_column, bootstrap, summary)
    return rows.withColumn("spans", F.coalesce(summary_column, F.array())).drop(
        summary_column
    )


def redact_personal_data(
    rows: DataFrame,
    text: str = "text",
    *,
    id_column: str = "doc_id",
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace the spans from :func:`with_personal_data` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. All rows are preserved.
    Texts without spans (including nulls) and all other columns are unchanged.
    """
    summary = F.struct(
        F.array_sort(F.collect_list(F.struct("start", "covered", "kind"))).alias(
            "spans"
        ),
        F.max("end").alias("covered"),
    )
    rows, summary_column = _with_span_summary(rows, text, id_column, bootstrap, summary)
    original_text = F.col(text)

    def redact_span(span: Column) -> Column:
        prefix = original_text.substr(
            span["covered"] + 1, span["start"] - span["covered"]
        )
        redacted_segment = F.concat(
            prefix, F.lit("["), F.upper(span["kind"]), F.lit("]")
        )
        return F.when(span["start"] >= span["covered"], redacted_segment)

    redacted = F.concat(
        F.array_join(F.transform(F.col(summary_column)["spans"], redact_span), ""),
        F.substr(original_text, F.col(summary_column)["covered"] + 1),
    )
    return rows.withColumn(text, F.coalesce(redacted, original_text)).drop(
        summary_column
    )


def _with_span_summary(
    rows: DataFrame,
    text: str,
    id_column: str,
    bootstrap: BootstrapConfig,
    summary: Column,
) -> tuple[DataFrame, str]:
    """Add the ``summary`` aggregate of each text's spans; return the DataFrame and column name."""
    join_key = make_unique_column_name("text_key", rows)
    summary_column = make_unique_column_name("found", rows)
    texts = rows.select(F.col(text).alias("text"))
    summaries = materialize_result(
        rows.sparkSession,
        lambda: _detect_spans(texts, bootstrap)
        .groupBy("text_key")
        .agg(summary.alias("found")),
    )
    summaries = summaries.toDF(join_key, summary_column)
    keyed = rows.withColumn(join_key, _hash_text(text))
    candidates, unmatched = split_by_bloom_filter(
        keyed, F.col(join_key), summaries.select(join_key)
    )
    joined = salted_join(
        candidates, summaries.hint("merge"), [join_key], "left", spread=id_column
    )
    return (
        joined.unionByName(unmatched, allowMissingColumns=True).drop(join_key),
        summary_column,
    )


def _detect_spans(texts: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Return one row per span of each distinct text; ``covered`` is the max end of earlier spans."""
    mentions = materialize(_extract_mentions(texts))
    span_columns = ["text_key", "kind", "start", "end"]
    candidate_patterns = mentions.filter(~F.col("is_seed")).select(
        *span_columns, F.explode("patterns").alias("pattern")
    )
    reliable_patterns = learn_reliable_patterns(mentions, texts, bootstrap).select(
        "pattern"
    )
    learned_spans = lookup(
        candidate_patterns, reliable_patterns, "pattern", "left_semi", spread="text_key"
    )
    span_window = Window.partitionBy("text_key").orderBy("start", F.desc("end"), "kind")
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        mentions.filter("is_seed")
        .select(*span_columns)
        .union(learned_spans.select(*span_columns).distinct())
        .withColumn("covered", F.coalesce(max_previous_end, F.lit(0)))
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract each distinct text's seed matches and the candidates that do not overlap a seed."""
    rules = (*RULES, CANDIDATE_RULE)
    # Deduplicate before the shuffle so each window partition has one copy of a text's matches.
    matches = (
        texts.filter(F.col("text").rlike(CANDIDATE_RULE.hint))
        .select(_hash_text("text").alias("text_key"), "text")
        .select("text_key", F.inline(F.concat(*map(_find_matches, rules))))
        .groupBy("text_key", "kind", "number", "advance", "instance", "context")
        .agg(F.count("*").alias("n_copies"))
        .repartition("text_key")
    )
    end = F.sum("advance").over(
        Window.partitionBy("text_key", "kind").orderBy("number")
    )
    is_accepted = F.coalesce(
        *(
            F.when(F.col("kind") == rule.kind, rule.accepts(F.col("instance")))
            for rule in rules
        )
    )
    is_seed = F.col("kind") != CANDIDATE_RULE.kind
    text_window = Window.partitionBy("text_key")
    last_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        text_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        text_window.orderBy(F.desc("start"))
    )
    overlaps = (last_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    return (
        matches.withColumn("end", end.cast("int"))
        .withColumn("start", F.col("end") - F.length("instance"))
        .filter(is_accepted)
        .withColumns(
            {"is_seed": is_seed, "overlaps": F.coalesce(overlaps, F.lit(False))}
        )
        .filter("is_seed OR NOT overlaps")
        .withColumn("patterns", extract_preceding_patterns(F.col("context")))
        .select(
            "text_key",
            "kind",
            "start",
            "end",
            "instance",
            "is_seed",
            "patterns",
            "n_copies",
        )
    )


def _find_matches(rule: DetectionRule) -> Column:
    """Return each match with its left context and its end offset from the previous match's end."""
    text = F.col("text")
    gap_match_pairs = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, F.lit(rule.pattern), 0).alias("match"),
    )
    matches = F.transform(
        F.filter(gap_match_pairs, lambda pair: pair["match"].isNotNull()),
        lambda pair, index: F.struct(
            F.lit(rule.kind).alias("kind"),
            index.alias("number"),
            (F.length(pair["gap"]) + F.length(pair["match"])).alias("advance"),
            pair["match"].alias("instance"),
            F.right(pair["gap"], F.lit(_CONTEXT_CHARACTERS)).alias("context"),
        ),
    )
    return F.when(text.rlike(rule.hint), matches).otherwise(F.array())


def _hash_text(text: str) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's PII counts by type, a digest of its rule-based spans, and all spans."""

    def filter_spans(predicate: Callable[[Column], Column]) -> Column:
        return F.filter("spans", lambda span: predicate(span["kind"]))

    def count_spans(pii_type: str) -> Column:
        return (
            F.size(filter_spans(lambda kind: kind == pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
        )

    def serialize_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
            ),
            ",",
        )

    return with_personal_data(read_table(spark, source, "documents")).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in RULES),
        F.sha2(
            serialize_spans(filter_spans(lambda kind: kind != CANDIDATE_RULE.kind)), 256
        ).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        count_spans(CANDIDATE_RULE.kind),
    )
