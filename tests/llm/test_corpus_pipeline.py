from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from foldwise.runtime import stored
from tests.llm.builders import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus,
    make_document_rows,
    make_random_text,
)


def run_stages(spark, rows):
    docs_df = make_corpus(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, ""))
        yield docs_df.collect()


def test_each_stage_transforms_previous_stage_output(spark):
    # The password is fake test data.
    text_with_secret = f"{make_random_text(50, 100)} password=not-a-real-one"
    rows = make_document_rows(
        [
            make_random_text(0, 100),
            make_random_text(1, 100),
            make_random_text(1, 100).upper(),
            "too short",
            text_with_secret,
        ],
        source="blog",
    )
    filtered, deduplicated, redacted, mixed, pieces = run_stages(
        spark, [*rows, *EDGE_CASE_ROWS]
    )

    assert Counter(row.doc_id for row in filtered) == Counter(
        [0, 1, 2, 4, -6, -7, -7, -7, None]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [0, 1, 4, -6, -7, -7, None]
    )
    (changed_row,) = set(redacted) - set(deduplicated)
    assert (
        changed_row.text == f"{make_random_text(50, 100)} password=[REDACTED]"
        and changed_row.n_chars == len(changed_row.text)
    )
    assert set(mixed) <= set(redacted) and {row[4:-1] for row in mixed} == {
        tuple(CONFLICTING_COLUMNS)
    }
    assert Counter(row.doc_id for row in mixed if row.source == "blog") == {
        0: 3,
        1: 3,
        4: 3,
    }
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_all_stages_handle_empty_input(spark):
    assert list(run_stages(spark, [])) == [[]] * len(corpus_pipeline.STAGES)


def test_sample_dataset_is_packed_into_full_sequences(spark, tiny_data):
    sequence_lengths = (
        corpus_pipeline.run(spark, tiny_data)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    assert {length for _, length in sorted(sequence_lengths)[:-1]} == {2048}
