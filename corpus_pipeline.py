"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, including extra ones. The first stage drops null, empty and very short texts, and the
second drops duplicate rows. Null ids, languages and sources are treated as regular values, long texts are not
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from foldwise.llm.mixing import mix_sources
from foldwise.llm.packing import pack
from foldwise.llm.quality import drop_low_quality
from foldwise.llm.queries import END_ID, SOURCE_WEIGHTS, tokenizer_path
from foldwise.llm.secret_scan import redact_secrets
from foldwise.llm.simhash import drop_near_duplicates
from foldwise.runtime import materialize_steps
from foldwise.sources.tables import read_table, repartition_to_cores


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or are outliers for their language and source."""
    return drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets with a placeholder and recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, up to three times each, to match the target source weights by word count."""
    return mix_sources(docs, SOURCE_WEIGHTS, max_epochs=3).rows()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack 2,048-token sequences that each follow the sampled mixture, and return their segments with token ids."""
    return pack(docs, tokenizer_path(), END_ID, sequence_length=2048).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("secret_scan", hide_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared directory. Only the final output is retained.
    """
    docs = repartition_to_cores(read_table(spark, sf_dir, "documents"))
    return materialize_steps(
        docs, [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    )
