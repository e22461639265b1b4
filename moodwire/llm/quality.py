"""Quality filtering with two fixed rules and a decision list learned from labelled documents.

Statistics and verdicts are row-level built-in expressions, so evaluation needs no shuffle and no
Python UDFs. A statistic is computed only if a rule tests it or a caller selects it.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    log1p,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from moodwire.llm.corpus import (
    ROW,
    doc_id,
    let,
    read_documents,
    read_labels,
    unpack_row,
    pack_row,
    text_or_empty,
    with_unique_columns,
)
from moodwire.llm.decision_list import Rule, first_match, learn_rules
from moodwire.operators.columns import with_expensive_column

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
MAX_EXAMPLES = 20_000

_WORD = r"[^\x20\x09-\x0D]+"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count_duplicates(items: Column) -> Column:
    """Count the items that duplicate an earlier item."""
    return let(items, lambda values: size(values) - size(array_distinct(values)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text."""
    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, WINDOW_WORDS)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, i + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        increments = transform(
            sorted_starts,
            lambda start, i: least(
                start - get(sorted_starts, i - 1), lit(WINDOW_WORDS)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", get_ngram(start)).alias("window"), start.alias("start")
        ),
    )
    # Distinct hashes rule out duplicate n-grams, which lets most texts skip the sort.
    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(_count_duplicates(hashes) == 0, 0)
        .otherwise(
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )


def _count(pattern: str) -> Column:
    return regexp_count("text", lit(pattern))


def _with_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add each row's words, lines, count metrics and the result of the fixed rules."""
    texts = documents.select(pack_row(), text_or_empty())
    tokenized = with_expensive_column(
        texts, "words", regexp_extract_all("text", lit(_WORD), 0)
    )
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(_WORD))
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _count("[#*$%&|<>]"),
        "n_dup_lines": _count_duplicates(col("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        tokenized.withColumn("lines", lines)
        .withColumns({name: count.cast("bigint") for name, count in counts.items()})
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
    )


def _statistics() -> dict[str, Column]:
    """Return the features for learned rules, derived from the ``_with_quality_metrics`` columns."""

    def safe_ratio(denominator: Column | str, numerator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    return {
        "n_words": col("n_words"),
        "mean_word_length": safe_ratio("n_words", col("word_chars")),
        "words_per_line": safe_ratio(size("lines"), col("n_words")),
        "symbol_share": safe_ratio("word_chars", col("n_symbols")),
        "upper_case_share": safe_ratio("word_chars", _count(r"\p{Lu}")),
        "digit_share": safe_ratio("word_chars", _count(r"\p{Nd}")),
        "punctuation_share": safe_ratio("word_chars", _count(r"\p{P}")),
        # The log type-token ratio barely decreases with length for good-quality text.
        "word_variety": safe_ratio(
            log1p("n_words"), log1p(size(array_distinct("words")))
        ),
        "repeat_word_share": safe_ratio("n_words", col("n_repeat_words")),
        "dup_line_share": safe_ratio(size("lines"), col("n_dup_lines")),
    }


@with_unique_columns
def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rejection rules from documents whose ``quality`` label is 0 (bad) or 1 (good).

    Statistics are collected for at most ``max_examples`` labelled documents, sampled by a hash of
    the id. Documents that already fail the fixed rules are excluded. Other labels are ignored, and
    an id with both labels counts as good. No rules are returned unless both classes have examples.
    """
    sample_key = xxhash64("doc_id")
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg((F.max("quality") == 0).alias("is_bad"))
        .join(documents.select(doc_id()).distinct(), "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_examples)
    )
    labelled = documents.select(doc_id(), "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    statistics = _statistics()
    values = array(*(value.cast("double") for value in statistics.values())).alias(
        "values"
    )
    examples = _with_quality_metrics(labelled).select(
        f"{ROW}.doc_id", f"{ROW}.is_bad", "base_failed", values
    )
    collected = examples.orderBy(sample_key, "values").limit(max_examples).collect()
    rows = [row for row in collected if not row.base_failed]
    features = np.array([row["values"] for row in rows]).reshape(
        len(rows), len(statistics)
    )
    return learn_rules(
        dict(zip(statistics, features.T)), np.array([row.is_bad for row in rows], bool)
    )


def _apply_quality_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    evaluated = _with_quality_metrics(documents).withColumn(
        "failed_rule", first_match(rules, _statistics())
    )
    return with_expensive_column(
        evaluated, "kept", ~col("base_failed") & isnull("failed_rule")
    )


@with_unique_columns
def judge_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add counts and a quality verdict to every row. Words are delimited by ASCII whitespace.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words in 8-grams that occur more than once).
    ``base_failed`` means under 20 words or over 30% repeated words. ``failed_rule`` is the first of
    ``rules`` that matches, and a row is ``kept`` if it passes both checks.

    Null or empty text has counts of 0 and fails; long text is not truncated. Each row is evaluated
    independently, regardless of its id. Existing columns with the output names are overwritten, and
    others pass through. Empty input produces empty output.
    """
    return unpack_row(
        _apply_quality_rules(documents, rules),
        *_COUNTS,
        "base_failed",
        "kept",
        "failed_rule",
    )


@with_unique_columns
def drop_low_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with only their original columns."""
    return unpack_row(_apply_quality_rules(documents, rules).filter("kept"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn rules from the labelled documents and apply them to all documents."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    rules = learn_quality_rules(documents, read_labels(spark, data_dir))
    return judge_quality(documents, rules).drop("text")
