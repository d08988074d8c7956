from pyspark.sql.functions import col, lit
from pytest import approx
from xxhash import xxh64_intdigest

from foldwise.llm.fingerprints import (
    containment_in_merged,
    fingerprint_documents,
    merge,
    merge_all_sketches,
    rescale,
    scaled_sketch,
    to_hex,
)
from foldwise.runtime import create_small_dataframe
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_document_rows,
    make_random_text,
    split_words,
)


def shingle_hashes(text):
    word_hashes = [
        xxh64_intdigest(word.encode(), 42).to_bytes(8, "little")
        for word in split_words(text)
    ]
    for start in range(max(len(word_hashes) - 4, bool(word_hashes))):
        state = 42
        for word_hash in word_hashes[start : start + 5]:
            state = xxh64_intdigest(word_hash, state)
        yield state >> 1


def reference_sketch(*texts, scale=8):
    hashes = sorted({value for text in texts for value in shingle_hashes(text)})
    return [value for value in hashes if value < 2**63 // scale]


def test_sketches_match_reference(spark):
    docs_df = make_corpus(
        spark,
        [
            *make_document_rows([make_random_text(seed, seed) for seed in range(40)]),
            *EDGE_CASE_ROWS,
        ],
    )
    sketches_df = fingerprint_documents(docs_df.withColumn("sketch", lit("replaced")))
    for text, sketch, sketch_hex in sketches_df.select(
        "text", "sketch", to_hex(col("sketch"))
    ).collect():
        assert sketch == reference_sketch(text) and sketch_hex == "".join(
            f"{value:016x}" for value in sketch
        )
    assert fingerprint_documents(make_corpus(spark, [])).collect() == []


def test_containment_between_texts_of_very_different_lengths(spark):
    book = make_random_text(1, 40_000)
    cases = [
        (book[50_000:53_000], book, 1.0),
        (f"{book[:6000]} {make_random_text(2, 900)}", book, 0.5),
        (book, book[:3000], 0.01),
        (make_random_text(3, 500), book, 0.0),
        ("a b", "a  b", 1.0),
        ("a b", "a c", 0.0),
        (None, "", 1.0),
        ("", "a", 0.0),
    ]
    cases_df = create_small_dataframe(
        spark, cases, "text string, other string, expected double"
    )
    for row in (
        fingerprint_documents(cases_df, compare_with=["other"])
        .select("in_other", "expected")
        .collect()
    ):
        assert row.in_other == approx(row.expected, abs=0.07)


def test_short_excerpts_are_fully_contained_in_source_text(spark):
    book_words = split_words(make_random_text(1, 2000))
    rows = [
        (" ".join(book_words[start : start + 10]), " ".join(book_words))
        for start in range(0, 2000, 10)
    ]
    results = fingerprint_documents(
        create_small_dataframe(spark, rows, "text string, book string"), ["book"]
    ).collect()
    assert {row.in_book for row in results} == {1.0} and sum(
        not row.sketch for row in results
    ) > 50


def test_merged_and_rescaled_sketches_match_reference(spark):
    long_text = make_random_text(1, 900)
    short_text = make_random_text(2, 3)
    sketches = [scaled_sketch(lit(text)) for text in (long_text, short_text)]
    merged, rescaled = (
        spark.range(1).select(merge(*sketches), rescale(sketches[0], 32)).first()
    )
    assert (merged, rescaled) == (
        reference_sketch(long_text, short_text),
        reference_sketch(long_text, scale=32),
    )


def test_containment_in_corpus_merged_from_two_batches(spark, no_broadcasts):
    books = [make_random_text(1, 9000), make_random_text(2, 9000), None]
    first_df, second_df = (
        merge_all_sketches(
            fingerprint_documents(make_corpus(spark, make_document_rows(batch)))
        )
        for batch in (books[:2], books[1:])
    )
    excerpts = f"{books[0][:3000]} {books[1][-3000:]}"
    rows = [
        *make_document_rows(
            [
                excerpts,
                f"{excerpts} {make_random_text(3, 900)}",
                make_random_text(4, 500),
                *[excerpts] * 50,
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    corpus_hashes = set(reference_sketch(*books))
    sketches = [
        (doc_id, reference_sketch(text)) for doc_id, text in {row[:2] for row in rows}
    ]
    expected = [
        (
            doc_id,
            len(corpus_hashes.intersection(sketch)) / len(sketch) if sketch else None,
        )
        for doc_id, sketch in sketches
    ]

    actual = containment_in_merged(
        fingerprint_documents(make_corpus(spark, rows)), first_df.union(second_df)
    ).collect()
    assert sort_rows(actual) == sort_rows(expected)
    assert [dict(actual)[doc_id] for doc_id in range(3)] == approx(
        [1, 0.5, 0], abs=0.07
    )
    assert (
        containment_in_merged(
            fingerprint_documents(make_corpus(spark, [])), first_df
        ).collect()
        == []
    )
