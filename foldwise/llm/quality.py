"""Quality rules with adaptive thresholds per language and source.

Text metrics are computed once per document. The values of each signal are counted, per language and source, in
logarithmic buckets (DDSketch; Masson, Rim and Lee, 2019). Sketches merge by summing counts, so they are independent
of partitioning, and sketches from earlier batches can be saved and reused. A document is rejected if a signal falls
far outside the quartiles of its group. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from foldwise.llm.documents import let, text_or_empty, words
from foldwise.operators.joins import join_lookup, join_null_safe
from foldwise.runtime import materialize, stored

SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 3
# Ratio between a sketch bucket's upper and lower bounds, which determines the relative error of a quantile.
BUCKET_RATIO = 1.02
_POSITION_MASK = 2**32 - 1


@dataclass(frozen=True)
class Signal:
    """A quality signal, defined as the ratio of two text metrics.

    ``least_spread`` is a lower bound on the interquartile range, so that small deviations are not rejected in a
    group where nearly all documents have the same value.
    """

    name: str
    count: str
    per: str
    least_spread: float
    has_lower_limit: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, has_lower_limit=True),
    Signal("symbols", "n_symbols", "n_words", 0.05),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.1),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the fixed and adaptive quality rules.

    Every document needs at least ``min_words`` words, of which at most ``max_repeat_percent`` percent are repeated.
    Each signal must also be within ``fence`` interquartile ranges of its group's quartiles. A group's sketch is
    merged with the language-level sketch, weighted as ``language_weight`` documents, so a source's thresholds
    shift gradually from its language's to its own as it grows.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    language_weight: int = 50
    signals: Sequence[Signal] = SIGNALS


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    history: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the ``measure_text`` fields and the rule results for each row.

    ``base_failed`` is true if a fixed rule failed, ``outliers`` lists the signals outside their thresholds, and
    ``kept`` is true if neither applies. A text with no words (including null) has all-zero metrics and fails the
    fixed rules. Duplicate rows each count in the sketches. ``history`` is ``build_signal_sketches`` output for
    earlier documents, to be merged in. Texts are never truncated.
    """
    return _apply_quality_rules(docs, col("doc_id"), rules, history)


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    history: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``. Rows are stored with their metrics to avoid a shuffle."""
    return (
        _apply_quality_rules(docs, struct("*").alias("row"), rules, history)
        .filter("kept")
        .select("row.*")
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough: Column, rules: QualityRules, history: DataFrame | None
) -> DataFrame:
    counts = inline_outer(array(measure_text(text_or_empty())))
    metrics = stored(
        docs.select(
            passthrough,
            "lang",
            "source",
            counts,
            monotonically_increasing_id().alias("salt"),
        )
    )
    sketches = build_signal_sketches(metrics, rules.signals)
    thresholds = compute_thresholds(
        materialize(sketches if history is None else sketches.unionByName(history)),
        rules,
    )

    join_key = struct("lang", "source").alias("group")
    joined = join_lookup(
        metrics.select("*", join_key),
        thresholds.select(join_key, "limits"),
        ["group"],
        col("salt"),
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    outliers = array_compact(array(*map(_name_if_outlier, rules.signals)))
    evaluated = joined.select(
        *metrics.columns, base_failed.alias("base_failed"), outliers.alias("outliers")
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("outliers") == 0)
    ).drop("salt")


def _name_if_outlier(signal: Signal) -> Column:
    thresholds = col("limits")[signal.name]
    return when(
        (signal.value < thresholds.low) | (signal.value > thresholds.high), signal.name
    )


def measure_text(text: Column) -> Column:
    """Return a struct of text metrics.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (non-blank lines equal to an earlier one) and ``n_repeat_words`` (words in repeated 3-grams).
    """

    def build_metrics(doc_words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(doc_words),
            "word_chars": length(array_join(doc_words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _repeated_words(doc_words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        words(text),
        lambda doc_words: let(
            non_blank_lines, lambda lines: build_metrics(doc_words, lines)
        ),
    )


def _values_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose key occurs more than once. Sorting the values must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: (key(x) == key(get(sorted_values, i - 1)))
            | (key(x) == key(get(sorted_values, i + 1))),
        )

    return let(sort_array(values), keep_adjacent_duplicates)


def _repeated_words(doc_words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting integers is cheap, so n-grams are prefiltered by a short hash and only candidates are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(doc_words, start + offset) for offset in range(REPEAT_WINDOW)]

    def extract_hash(packed: Column) -> Column:
        return packed.bitwiseAND(~_POSITION_MASK)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    all_starts = sequence(lit(0), greatest(size(doc_words) - REPEAT_WINDOW, lit(0)))
    hashed = transform(
        all_starts, lambda start: extract_hash(xxhash64(*get_ngram(start))) + start
    )
    repeated = _values_with_duplicate_keys(
        transform(_values_with_duplicate_keys(hashed, extract_hash), unpack_ngram),
        lambda ngram: ngram.words,
    )
    return let(sort_array(repeated.start), count_covered_words)


def build_signal_sketches(
    metrics: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Count ``evaluate_quality`` output rows per ``lang``, ``source``, ``signal`` and ``bucket`` (its upper bound).

    The union of two sketch tables is the sketch of their combined documents.
    """
    entries = array(
        *(
            struct(lit(signal.name).alias("signal"), signal.value.alias("value"))
            for signal in signals
        )
    )
    values = metrics.select("lang", "source", inline(entries)).filter(
        col("value").isNotNull()
    )
    bucket = zeroifnull(F.pow(BUCKET_RATIO, ceil(log(BUCKET_RATIO, "value"))))
    return values.groupBy("lang", "source", "signal", bucket.alias("bucket")).count()


def compute_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``limits`` per ``lang`` and ``source``: a struct of ``low`` and ``high`` thresholds by signal name."""
    smoothed = sketches.unionByName(
        _downsample_language_sketches(sketches, rules.language_weight)
    )

    def compute_iqr_bounds(signal: Signal) -> Column:
        bucket = when(col("signal") == signal.name, col("bucket"))
        q1, q3 = (
            F.min(when(col("rank") >= quantile * col("total"), bucket))
            for quantile in (0.25, 0.75)
        )
        margin = rules.fence * greatest(q3 - q1, lit(signal.least_spread))
        low = q1 - margin if signal.has_lower_limit else lit(0.0)
        return struct(low.alias("low"), (q3 + margin).alias("high")).alias(signal.name)

    thresholds = struct(*map(compute_iqr_bounds, rules.signals))
    return (
        _merge_and_rank_sketches(smoothed, ["lang", "source"])
        .groupBy("lang", "source")
        .agg(thresholds.alias("limits"))
    )


def _merge_and_rank_sketches(
    sketches: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge the sketches of each group, adding each bucket's cumulative count (``rank``) and the sketch ``total``."""
    merged = sketches.groupBy(*group_cols, "signal", "bucket").agg(
        F.sum("count").alias("count")
    )
    window = Window.partitionBy(*group_cols, "signal")
    return merged.withColumns(
        {
            "rank": F.sum("count").over(window.orderBy("bucket")),
            "total": F.sum("count").over(window),
        }
    )


def _downsample_language_sketches(sketches: DataFrame, weight: int) -> DataFrame:
    """Return each source's language-level sketch, downsampled to ``weight`` documents at evenly spaced ranks."""
    count = expr(f"{weight:d} * rank div total - {weight:d} * (rank - count) div total")
    sampled = (
        _merge_and_rank_sketches(sketches, ["lang"])
        .withColumn("count", count)
        .filter(col("count") > 0)
    )
    lang_sketches = sampled.groupBy("lang").agg(
        collect_list(struct("signal", "bucket", "count")).alias("buckets")
    )
    sources = sketches.select("lang", "source").distinct()
    return join_null_safe(sources, lang_sketches, ["lang"]).select(
        "lang", "source", inline("buckets")
    )
