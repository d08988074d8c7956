"""Tests for the built-in queries on the provided document datasets."""

import hashlib
import re

import pandas as pd
import pytest
from pytest import approx

from foldwise.llm import queries
from tests import brute_force
from tests.builders import get_physical_plan
from tests.comparison import assert_matches_sql
from tests.llm import test_alignment, test_suffix_dedup
from tests.llm.test_simhash import reference_simhash


def join_documents(result_df, data_dir, table_name="documents"):
    return result_df.toPandas().merge(
        pd.read_parquet(f"{data_dir}/{table_name}.parquet"), on="doc_id"
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.substring_dedup, queries.WORDS_WITHOUT_REPEATS_SQL),
        (queries.quality_rules, queries.QUALITY_VERDICTS_SQL),
        (queries.phrase_collocations, queries.BEST_PHRASES_SQL),
    ],
    ids=["substring_dedup", "quality_rules", "phrase_collocations"],
)
def test_query_matches_reference_sql(spark, tiny_data, query, statement):
    assert_matches_sql(query(spark, tiny_data), statement, tiny_data)


def test_exact_duplicates_share_a_component(spark, tiny_data):
    pdf = join_documents(queries.simhash_near_dedup(spark, tiny_data), tiny_data)
    assert list(pdf.fingerprint) == [
        f"{reference_simhash(text):016x}" for text in pdf.text
    ]
    assert (pdf.groupby("text").component_id.nunique() == 1).all()


def test_packing_fills_all_sequences_but_the_last(spark, tiny_data):
    segments = queries.mixture_packing(spark, tiny_data).toPandas()
    assert (segments.groupby("sequence_id").length.sum().iloc[:-1] == 2048).all()
    assert (
        segments.groupby("doc_id")
        .length.sum()
        .equals(segments.groupby("doc_id").doc_tokens.max())
    )


def test_source_mixing_meets_targets_without_python_udfs(spark, tiny_data):
    result_df = queries.source_mixing(spark, tiny_data)
    by_source = join_documents(result_df, tiny_data).groupby("source")
    assert list(by_source.taken.sum()) == approx(list(by_source.target.max()), abs=0.5)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_quality_rules_agree_with_quality_labels(spark, small_data):
    pdf = join_documents(
        queries.quality_rules(spark, small_data), small_data, "labels"
    ).query("not base_failed")
    assert (
        pdf.kept[pdf.quality == 1].mean() > 0.98
        and pdf.kept[pdf.quality == 0].mean() < 0.05
    )


def test_detects_license_notices(spark, small_data):
    pdf = join_documents(queries.license_scan(spark, small_data), small_data)
    has_notice = pdf.text.str.contains(
        r"(?m)^(?:Licensed|Released|This work|All rights) "
    )
    assert has_notice.any() and pdf.licenses.map(len).gt(0).equals(has_notice)


def test_plaintext_secrets_are_counted_and_hashed(spark, small_data):
    pdf = join_documents(queries.secret_scan(spark, small_data), small_data)
    assert (
        list(pdf.n_access) == list(pdf.text.str.count("AKIA[A-Z0-9]{16,}"))
        and pdf.n_assign.sum() > 0
    )
    assert list(pdf.base_sha256) == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in pdf.spans
    ]


def test_plaintext_secret_digest_uses_full_match_spans(spark, tmp_path):
    # These are fake credentials for testing.
    texts = [
        f"😀 Token = '{'0f' * 12}' AKIA{'MADEUP00' * 2}",
        "secret=short api_key:abcdef",
        "token%3Dabcdef",
        None,
    ]
    spark.createDataFrame(enumerate(texts), "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(queries.secret_scan(spark, str(tmp_path)).collect())
    plaintext_spans = ["assign:2:35,hex:11:35,access:37:57", "assign:13:27", "", ""]
    assert [row[1:4] for row in rows] == [(1, 1, 1), (1, 0, 0), (0, 0, 0), (0, 0, 0)]
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in plaintext_spans
    ]
    assert [row.spans for row in rows] == [*plaintext_spans[:2], "assign:0:14", ""]


def test_toxicity_on_held_out_documents(spark, small_data):
    pdf = join_documents(
        queries.toxicity_scores(spark, small_data), small_data, "labels"
    ).query("held_out")
    assert (
        brute_force.auc(pdf.toxic, pdf.score) > 0.8
        and (pdf.predicted == pdf.toxic).mean() > 0.9
    )


def read_documents(data_dir):
    return sorted(
        pd.read_parquet(f"{data_dir}/documents.parquet")[["doc_id", "text"]].itertuples(
            index=False
        )
    )


def test_suffix_array_dedup_matches_reference(spark, tiny_data):
    expected = [
        (*counts, len(removed_spans), hashlib.sha256(kept_bytes).hexdigest())
        for *counts, removed_spans, kept_bytes in test_suffix_dedup.reference_suffix_dedup(
            read_documents(tiny_data), 50
        )
    ]
    assert sorted(queries.suffix_array_dedup(spark, tiny_data).collect()) == expected


def test_tokenizer_alignment_matches_reference(spark, tiny_data):
    expected = [
        (*counts, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *counts, groups in test_alignment.reference_alignment(
            read_documents(tiny_data)
        )
    ]
    assert sorted(queries.tokenizer_alignment(spark, tiny_data).collect()) == expected
