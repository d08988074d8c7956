import math
import random
from collections import Counter

from foldwise.llm.quality import (
    QualityRules,
    drop_low_quality,
    evaluate_quality,
    build_signal_sketches,
)
from tests.llm.builders import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_document_rows,
    make_random_text,
    split_words,
)

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
RULES = QualityRules(language_weight=20)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def reference_signals(text):
    n_words, word_chars, n_symbols, n_dup_lines, n_repeated, _ = reference_counts(text)
    n_lines = sum(bool(split_words(line)) for line in text.split("\n"))
    return (
        word_chars / n_words,
        n_symbols / n_words,
        n_dup_lines / n_lines,
        n_repeated / n_words,
    )


def reference_verdicts(rows, weight):
    signals = {row: reference_signals(row[1]) for row in rows if split_words(row[1])}

    def get_bucketed_values(signal_idx, group):
        values = [
            signals[row][signal_idx]
            for row in rows
            if row in signals and row[2:][: len(group)] == group
        ]
        return sorted(
            value and 1.02 ** math.ceil(math.log(value, 1.02)) for value in values
        )

    def is_within_bounds(row, signal_idx, min_iqr):
        lang_values = get_bucketed_values(signal_idx, row[2:3])
        lang_prior = [
            lang_values[-(-step * len(lang_values) // weight) - 1]
            for step in range(1, weight + 1)
        ]
        blended = sorted(get_bucketed_values(signal_idx, row[2:]) + lang_prior)
        q1, q3 = (
            blended[math.ceil(quantile * len(blended)) - 1] for quantile in (0.25, 0.75)
        )
        margin = 3 * max(q3 - q1, min_iqr)
        return (
            (0 if signal_idx else q1 - margin)
            <= signals[row][signal_idx]
            <= q3 + margin
        )

    min_iqrs = list(enumerate([0.5, 0.05, 0.1, 0.1]))
    return [
        not reference_counts(row[1])[-1]
        and all(is_within_bounds(row, *args) for args in min_iqrs)
        for row in rows
    ]


def make_text_with_symbols(seed):
    return make_random_text(seed, 100).replace("w", "$")


def test_counts_match_reference(spark):
    texts = [make_random_text(seed, 5 * seed, 2 + seed // 3) for seed in range(30)]
    rows = [
        *make_document_rows(
            [*texts, "a a a", "a a a a", "ab c d a bc d", "<a>\n \n<a>\n \n<a>\r\n<a>"]
        ),
        *EDGE_CASE_ROWS,
    ]
    actual = (
        evaluate_quality(make_corpus(spark, rows)).select("doc_id", *COUNTS).collect()
    )
    assert sort_rows(actual) == sort_rows(
        (row[0], *reference_counts(row[1])) for row in rows
    )


def test_thresholds_are_per_source_with_language_fallback(spark, no_broadcasts):
    clean_rows = [
        *make_document_rows([make_random_text(seed, 100) for seed in range(120)]),
        *make_document_rows(
            [make_text_with_symbols(seed) for seed in range(25)],
            source="code",
            first=200,
        ),
        *make_document_rows(
            [make_text_with_symbols(seed) for seed in range(3)],
            lang="perl",
            source="tiny",
            first=300,
        ),
    ]
    short_words = " ".join(map(chr, range(0x4E00, 0x4E64)))
    low_quality_rows = [
        *make_document_rows(
            [
                make_text_with_symbols(1),
                make_random_text(2, 100) + "\nmenu\nhome" * 6,
                short_words,
            ],
            first=400,
        ),
        *make_document_rows([make_text_with_symbols(2)], source="tiny", first=500),
    ]
    actual = drop_low_quality(
        make_corpus(spark, [*clean_rows, *low_quality_rows, *EDGE_CASE_ROWS]), RULES
    ).collect()
    expected = [
        *clean_rows,
        *(row for row in EDGE_CASE_ROWS if len(split_words(row[1])) >= 50),
    ]
    assert sort_rows(actual) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_verdicts_match_reference_for_any_source_size(spark):
    rng, rows = random.Random(0), list(EDGE_CASE_ROWS)
    groups = [
        ("en", "web", 150, 2),
        ("en", "wiki", 30, 12),
        ("en", None, 3, 40),
        (None, "x", 9, 9),
    ]
    for lang, source, size, n_symbols in groups:
        texts = [
            make_random_text(seed, 70).replace(
                "w", "#", int(n_symbols * rng.lognormvariate(0, 1))
            )
            for seed in range(size)
        ]
        rows += make_document_rows(
            [text + "\nmenu" * int(rng.expovariate(0.6)) for text in texts],
            lang,
            source,
            len(rows),
        )
    expected = reference_verdicts(rows, RULES.language_weight)
    assert 3 < expected[len(EDGE_CASE_ROWS) :].count(False) < 40
    actual = (
        evaluate_quality(make_corpus(spark, rows), RULES)
        .select("doc_id", "kept")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (row[0], is_kept) for row, is_kept in zip(rows, expected)
    )


def test_texts_are_not_shuffled(spark):
    filtered_df = drop_low_quality(make_corpus(spark, EDGE_CASE_ROWS))
    assert (
        "Exchange hashpartitioning"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_merges_sketches_from_previous_batches(spark):
    previous_df = evaluate_quality(
        make_corpus(
            spark,
            make_document_rows([make_random_text(seed, 100) for seed in range(30)]),
        ),
        RULES,
    )
    batch_df = make_corpus(spark, make_document_rows([make_text_with_symbols(0)]))
    assert evaluate_quality(batch_df, RULES).first().kept
    assert evaluate_quality(
        batch_df, RULES, build_signal_sketches(previous_df)
    ).first().outliers == ["symbols"]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_corpus(spark, [])).collect() == []
