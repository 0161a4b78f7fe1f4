"""Detect personal data (PII) with regex rules, then bootstrap more identifiers from the matches.

Email and IP addresses, card numbers and phone numbers that pass validation are the seeds. The words
around any identifier-like token are its lexical patterns. On the bipartite graph of patterns and
identifiers, a pattern's confidence comes from the trust scores of its identifiers, and an
identifier's trust score from the confidence of its patterns. Iterating to convergence finds
identifiers that no rule matches, such as a local phone number after "call me at".

Everything is a Spark SQL expression, join or aggregation, and the texts are read once.
"""

from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    product,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
)

from hoopmill.llm.expressions import SPANS_TYPE, let, prefix_sums
from hoopmill.llm.tables import select_id_and_text
from hoopmill.runtime import Scratch, materialize, repartition_small_input

# Possessive quantifiers and look-behinds do not change what matches. They keep Java's regex engine
# linear and prevent stack overflows on long runs of letters or digits.
RULE_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LEARNED_KIND = "identifier"

# Candidate identifiers: grouped digits, or a token that contains a digit or an at sign.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}_@.%+/-])"
    r"(?:[+(]?[0-9](?:[\x20().-]{0,2}[0-9])++(?![\p{L}_@/-])"
    r"|(?=[\p{L}_.%+/-]*+[0-9@])@?[\p{L}\p{N}_]++(?:[@.%+/-][\p{L}\p{N}_]++)*+)"
)
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CONTEXT_CHARS = 64
# Trust scores never decrease and are rounded to this precision, which guarantees convergence.
_CONFIDENCE_DECIMALS = 3


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for propagating trust scores from the seed identifiers.

    A pattern's confidence is the total trust of its distinct identifiers, divided by their count
    plus the smoothing term ``doubt``. A pattern is accepted if it reaches ``min_confidence`` and has
    at least ``min_support`` trusted identifiers. An identifier's trust is the probability that at
    least one of its accepted patterns is correct (noisy-OR), times ``decay``, which limits semantic
    drift. Identifiers that reach ``min_trust`` are reported.

    Propagation runs to convergence unless capped by ``iterations``. Tokens shorter than
    ``min_characters`` are skipped as plain numbers, such as years and scores; 1 includes all tokens.
    """

    iterations: int | None = None
    min_characters: int = 5
    min_support: int = 3
    min_confidence: float = 0.6
    min_trust: float = 0.5
    doubt: float = 1.0
    decay: float = 0.9


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return ``doc_id``, ``rule_spans`` and the bootstrapped ``learned_spans`` for each row.

    A span is ``(kind, start, end)`` in code points, end exclusive. Null and empty texts have no
    spans. Every input row is returned, including those with null or duplicate ids. The graph counts
    distinct identifiers, so duplicates do not increase a pattern's support. Long texts are matched
    in full, in linear time. Thresholds are inclusive. Empty input gives an empty result, and other
    columns are ignored. The raw identifiers are persisted only for the duration of the call.
    """
    text = col("text")
    may_contain_pii = text.rlike("[0-9@]")
    with Scratch(docs.sparkSession) as scratch:
        scanned = scratch.table(
            repartition_small_input(select_id_and_text(docs)).select(
                monotonically_increasing_id().alias("row_no"),
                "doc_id",
                when(may_contain_pii, rule_spans(text)).alias("rule_spans"),
                when(
                    may_contain_pii, _extract_mentions(text, settings.min_characters)
                ).alias("mentions"),
            )
        )
        mentions = scanned.select("row_no", inline("mentions"))
        span = struct(lit(LEARNED_KIND).alias("kind"), "start", "end")
        learned_spans = (
            mentions.join(
                _bootstrap_identifiers(mentions, settings, scratch),
                "value",
                "left_semi",
            )
            .groupBy("row_no")
            .agg(sort_array(collect_list(span)).alias("learned_spans"))
        )
        empty_spans = array().cast(SPANS_TYPE)
        span_columns = (
            coalesce(name, empty_spans).alias(name)
            for name in ("rule_spans", "learned_spans")
        )
        return materialize(
            scanned.join(learned_spans, "row_no", "left").select(
                "doc_id", *span_columns
            )
        )


def rule_spans(text: Column) -> Column:
    """Return the spans of each rule's leftmost non-overlapping matches that pass validation."""

    def find_spans(kind: str) -> Column:
        valid = F.filter(
            _find_regex_matches(text, RULE_PATTERNS[kind]),
            lambda m: _passes_validation(kind, m["value"]),
        )
        return transform(valid, lambda m: struct(lit(kind), m["start"], m["end"]))

    return concat(*(find_spans(kind).cast(SPANS_TYPE) for kind in RULE_PATTERNS))


def _passes_validation(kind: str, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$")
    if kind == "card":
        return length(digits).between(14, 19) & _passes_luhn(digits)
    if kind == "phone":
        return length(digits).between(10, 15)
    return lit(True)


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    reversed_digits = regexp_extract_all(reverse(digits), lit("."), 0)
    return (
        aggregate(
            transform(reversed_digits, weight_digit), lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )


def _find_regex_matches(text: Column, pattern: str) -> Column:
    """Return every match with its offsets and the unmatched text on either side.

    Spark returns matches without positions, so offsets are prefix sums of match and gap lengths.
    """

    def add_offsets(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_sums(segment_lengths),
            lambda end, i: struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    values = regexp_extract_all(text, lit(pattern), 0)
    return let(
        struct(values.alias("values"), split(text, pattern).alias("gaps")), add_offsets
    )


def _extract_mentions(text: Column, min_characters: int) -> Column:
    """Extract the identifier-like tokens of a text, each with its offsets and lexical patterns."""

    def tokenize(context: Column) -> Column:
        return regexp_extract_all(lower(context), lit(r"\p{L}+"), 0)

    def build_mention(match: Column) -> Column:
        before = substring_index(right(match["before"], lit(_CONTEXT_CHARS)), "\n", -1)
        after = substring_index(left(match["after"], lit(_CONTEXT_CHARS)), "\n", 1)
        second_last, last = (try_element_at(tokenize(before), lit(i)) for i in (-2, -1))
        first, second = (get(tokenize(after), i) for i in (0, 1))
        # A single context word is too weak a signal, unless it is a field label such as "phone:".
        patterns = array(
            when(before.rlike(r"[:=#]\s*$"), concat(last, lit(": _"))),
            concat(second_last, lit(" "), last, lit(" _")),
            concat(last, lit(" _ "), first),
            concat(lit("_ "), first, lit(" "), second),
        )
        fields = (match[name].alias(name) for name in ("value", "start", "end"))
        return struct(
            *fields, F.filter(patterns, lambda p: p.isNotNull()).alias("patterns")
        )

    candidates = _find_regex_matches(text, _CANDIDATE_PATTERN)
    return transform(
        F.filter(candidates, lambda match: length(match["value"]) >= min_characters),
        build_mention,
    )


def _bootstrap_identifiers(
    mentions: DataFrame, settings: BootstrapSettings, scratch: Scratch
) -> DataFrame:
    """Return the non-seed identifiers that reach ``min_trust``, in a ``value`` column.

    Both sides of every join are materialized, so Spark can split a hot pattern's skewed partition.
    """
    edges = mentions.select("value", explode("patterns").alias("pattern"))
    edges = scratch.table(edges.distinct())
    values = edges.select("value").distinct()
    seeds = scratch.table(
        values.filter(size(rule_spans(col("value"))) > 0).withColumn("trust", lit(1.0))
    )
    # Round to 9 decimals first, so that multiplication order cannot affect the final rounding.
    probability = F.round(settings.decay * (1 - product(1 - col("confidence"))), 9)
    trust = F.round(probability, _CONFIDENCE_DECIMALS).alias("trust")
    total_trust = F.sum(col("trust").cast(f"decimal(28, {_CONFIDENCE_DECIMALS})"))
    learned, total = seeds.limit(0), None
    for _ in islice(count(), settings.iterations):
        patterns = scratch.table(_score_patterns(edges, seeds.union(learned), settings))
        scored_values = edges.join(patterns, "pattern").groupBy("value").agg(trust)
        learned = scratch.table(scored_values.join(seeds, "value", "left_anti"))
        previous_total = total
        total = learned.agg(total_trust).first()[0]
        if total == previous_total:
            break
    return learned.filter(col("trust") >= settings.min_trust).select("value")


def _score_patterns(
    edges: DataFrame, trusted: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    confidence = F.round(F.sum("trust") / (F.count("*") + settings.doubt), 9)
    return (
        edges.join(trusted, "value", "left")
        .groupBy("pattern")
        .agg(confidence.alias("confidence"), F.count("trust").alias("support"))
        .filter(col("confidence") >= settings.min_confidence)
        .filter(col("support") >= settings.min_support)
    )
