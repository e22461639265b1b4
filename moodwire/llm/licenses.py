"""Find license statements with ordered signature rules.

One pass over a text's words finds its keywords. Only the rules for those keywords are run, so the
cost per text does not grow with the number of rules. Overlaps are then resolved: a detection
contained in a longer one is dropped, and the earlier rule takes priority in any remaining overlap.
All steps are row-level built-in expressions, with no shuffle and no Python UDFs.
"""

import json
from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    exists,
    flatten,
    from_json,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from moodwire.llm.corpus import (
    let,
    read_documents,
    unpack_row,
    pack_row,
    text_or_empty,
    with_unique_columns,
)
from moodwire.llm.license_rules import RULES, LicenseRule
from moodwire.operators.columns import with_expensive_column

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_TYPE = (
    "array<struct<label: string, keyword: string, pattern: string, confidence: double,"
    " always_kept: boolean, rank: int>>"
)


def _constant_array(values: list, schema: str) -> Column:
    """Build a constant array from JSON, since ``F.lit`` calls the JVM for every element."""
    return from_json(lit(json.dumps(values)), schema)


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _matches(normalized: Column, rule: Column) -> Column:
    """Return a rule's detections.

    Matches are wrapped in angle brackets, which no word contains, to find their word positions.
    """

    def find_positions(marker: str, words: Column) -> Column:
        return array_compact(
            transform(words, lambda word, i: when(word.contains(marker), i))
        )

    def to_detection(first: Column, last: Column) -> Column:
        fields = (
            rule[name].alias(name)
            for name in ("rank", "label", "confidence", "always_kept")
        )
        return struct(first.alias("first_word"), last.alias("last_word"), *fields)

    return let(
        split(regexp_replace(normalized, rule["pattern"], lit("<$0>")), " "),
        lambda words: zip_with(
            find_positions("<", words), find_positions(">", words), to_detection
        ),
    )


def _suppress_overlaps(
    detections: Column, radius: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Drop suppressed detections. Overlapping ones are at most ``radius`` array positions apart."""

    def drop_suppressed(detections: Column) -> Column:
        def should_keep(own: Column, i: Column) -> Column:
            nearby = F.slice(
                detections, greatest(i - radius, lit(0)) + 1, 2 * radius + 1
            )
            is_suppressed = exists(
                nearby, lambda other: ~other["always_kept"] & suppresses(other, own)
            )
            return own["always_kept"] | ~is_suppressed

        return F.filter(detections, should_keep)

    return let(detections, drop_suppressed)


def _length(detection: Column) -> Column:
    return detection["last_word"] - detection["first_word"] + 1


def _encloses(other: Column, own: Column) -> Column:
    covers = (other["first_word"] <= own["first_word"]) & (
        own["last_word"] <= other["last_word"]
    )
    return covers & (_length(other) > _length(own))


def _outranks(other: Column, own: Column) -> Column:
    overlaps = (other["first_word"] <= own["last_word"]) & (
        own["first_word"] <= other["last_word"]
    )
    return overlaps & (other["rank"] < own["rank"])


def _resolve_detections(normalized: Column, rules: Column) -> Column:
    """Find the detections of rules known to match the text, and resolve their overlaps."""

    def resolve(detections: Column) -> Column:
        def suppress(radius: Column) -> Column:
            return _suppress_overlaps(
                _suppress_overlaps(detections, radius, _encloses), radius, _outranks
            )

        # A rule starts at most one detection at each word.
        return let(array_max(transform(detections, _length)) * size(rules), suppress)

    matches_per_rule = transform(rules, lambda rule: _matches(normalized, rule))
    return let(sort_array(flatten(matches_per_rule)), resolve)


@with_unique_columns
def detect_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Add ``n_words`` and ``detections``, ordered by position in the text, to every row.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A detection
    has its zero-based ``first_word`` and ``last_word``, and its rule's ``rank``, ``label``,
    ``confidence`` and ``always_kept``. If two cover the same span, the earlier rule takes priority.

    Null or empty text has no words and no detections; long text is not truncated. Each row is
    scanned independently, regardless of its id. Existing columns with the two output names are
    overwritten, and others pass through. Empty input produces empty output.
    """
    ranked_rules = [
        rule._asdict()
        | {"rank": rank, "pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])"}
        for rank, rule in enumerate(rules)
    ]
    keywords = _constant_array(
        sorted({rule.keyword for rule in rules}), "array<string>"
    )

    def summarize_words(words: Column) -> Column:
        matched = array_intersect(words, keywords)
        return struct(
            size(words).cast("bigint").alias("n_words"), matched.alias("keywords")
        )

    def apply_rules(normalized: Column) -> Column:
        def is_match(rule: Column) -> Column:
            has_keyword = array_contains("gate.keywords", rule["keyword"])
            return has_keyword & regexp_like(normalized, rule["pattern"])

        matching_rules = F.filter(_constant_array(ranked_rules, _RULE_TYPE), is_match)
        return let(
            matching_rules, lambda matched: _resolve_detections(normalized, matched)
        )

    # Lowercasing all letters is much faster than translating only A to Z, finds the same word
    # boundaries and misses no keywords. Exact normalization runs only on texts with a keyword.
    texts = documents.select(pack_row(), text_or_empty())
    with_keywords = with_expensive_column(
        texts, "gate", let(_words(lower("text")), summarize_words)
    )
    normalized = array_join(
        _words(translate("text", ascii_uppercase, ascii_lowercase)), " "
    )
    detections = when(
        size("gate.keywords") > 0, let(normalized, apply_rules)
    ).otherwise(array())
    with_word_count = with_keywords.withColumn("n_words", col("gate.n_words"))
    scanned = with_expensive_column(with_word_count, "detections", detections)
    return unpack_row(scanned, "n_words", "detections")


def summarize_licenses(scanned: DataFrame) -> DataFrame:
    """Summarize each row's base phrase positions, labels and score (the highest confidence)."""
    base_detections = F.filter("detections", lambda detection: detection["always_kept"])

    def format_labels(detections: Column) -> Column:
        return array_join(sort_array(array_distinct(detections["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(base_detections).cast("bigint").alias("n_base"),
        array_min(base_detections["first_word"]).cast("bigint").alias("first_word"),
        array_max(base_detections["first_word"]).cast("bigint").alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(col("detections")).alias("labels"),
        coalesce(array_max("detections.confidence"), lit(0.0)).alias("score"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses and rights notices detected in each document."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return summarize_licenses(detect_licenses(documents))
