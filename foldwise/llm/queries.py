"""Predefined jobs on the ``documents`` table.

Each job takes ``(spark, data_dir)``, applies one operator to the whole table, and returns a report with digests in
place of texts and ids. Where the result can be expressed in SQL, an equivalent DuckDB query follows the job.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from foldwise.llm.alignment import align_tokenizers
from foldwise.llm.collocations import mine_collocations
from foldwise.llm.licenses import scan_licenses
from foldwise.llm.mixing import mix_sources
from foldwise.llm.packing import pack
from foldwise.llm.quality import evaluate_quality
from foldwise.llm.secret_scan import RULES, scan_secrets
from foldwise.llm.simhash import near_duplicate_groups
from foldwise.llm.substrings import remove_repeats
from foldwise.llm.suffix_dedup import remove_earlier_matches
from foldwise.llm.toxicity import train_toxicity, with_labels
from foldwise.sources.tables import read_table, repartition_to_cores

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
END_ID = 1
HELD_OUT_ONE_IN = 5


def tokenizer_path(directory: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        repartition_to_cores(_read_documents(spark, data_dir)),
        shingle_words=3,
        max_distance=2,
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences that each match the corpus mixture, and report chunk positions."""
    chunks = pack(
        repartition_to_cores(_read_documents(spark, data_dir)),
        tokenizer_path(),
        END_ID,
        sequence_length=2048,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages of 35 or more words and summarize each document's remaining text."""
    deduped = remove_repeats(
        repartition_to_cores(_read_documents(spark, data_dir)), min_words=35
    )
    normalized_text = trim(regexp_replace("kept_text", r"[\t-\r]\s*| \s+", " "))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


WORDS_WITHOUT_REPEATS_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
),
repeated AS (SELECT doc_id, place, 1 AS hit FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
marked AS (
    SELECT doc_id, place, word, count(hit) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 0 AS removed
    FROM words LEFT JOIN repeated USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document in a mixture with source weights cycling through 1, 2, 3."""
    return mix_sources(
        _read_documents(spark, data_dir),
        SOURCE_WEIGHTS,
        max_epochs=3,
        whole_documents=False,
    ).usage()


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses and license notices in each document."""
    return scan_licenses(repartition_to_cores(_read_documents(spark, data_dir)))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's plaintext secrets, and the full match spans of all its secrets."""

    def format_spans(col_name: str) -> Column:
        return array_join(
            transform(
                col_name, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_plaintext(kind: str) -> Column:
        return (
            size(F.filter("plain", lambda secret: secret.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    scanned = scan_secrets(
        repartition_to_cores(_read_documents(spark, data_dir)), with_names=True
    )
    return scanned.withColumn(
        "plain", F.filter("secrets", lambda secret: size(secret.encodings) == 0)
    ).select(
        "doc_id",
        *(count_plaintext(kind) for kind, _, _ in RULES),
        sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the fixed rules and its language and source thresholds."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluate_quality(_read_documents(spark, data_dir)).select(
        "doc_id", *metric_cols, "base_failed", "kept"
    )


QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, lang, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS passage FROM words
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (FROM windows WHERE passage IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY doc_id
),
measured AS (
    SELECT doc_id, lang, source, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)
),
signals AS (
    SELECT *, CASE WHEN ratio > 0 THEN pow(1.02::DOUBLE, ceil(ln(ratio) / ln(1.02::DOUBLE))) ELSE 0 END AS bucket
    FROM (
        SELECT doc_id, lang, source, unnest([1, 2, 3, 4]) AS signal,
            unnest([0.5, 0.05, 0.1, 0.1]::DOUBLE[]) AS least_spread,
            unnest([word_chars / n_words, n_symbols / n_words, n_dup_lines / n_lines, n_repeat_words / n_words]) ratio
        FROM measured WHERE n_words > 0
    )
),
blended AS (
    SELECT doc_id, lang, source, signal, least_spread, ratio, bucket FROM signals
    UNION ALL BY NAME
    SELECT sources.lang, source, signal,
        unnest([buckets[(step * len(buckets) + 49) // 50] FOR step IN range(1, 51)]) AS bucket
    FROM (SELECT DISTINCT lang, source FROM signals) sources
    JOIN (SELECT lang, signal, list(bucket ORDER BY bucket) AS buckets FROM signals GROUP BY ALL) pooled
    ON sources.lang IS NOT DISTINCT FROM pooled.lang
),
fenced AS (
    SELECT *, 3 * greatest(quartiles[2] - quartiles[1], least_spread) AS margin
    FROM (SELECT *, quantile_disc(bucket, [0.25, 0.75]) OVER (PARTITION BY lang, source, signal) quartiles FROM blended)
    WHERE doc_id IS NOT NULL
),
outliers AS (
    SELECT doc_id FROM fenced WHERE ratio > quartiles[2] + margin OR signal = 1 AND ratio < quartiles[1] - margin
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND doc_id NOT IN (FROM outliers) AS kept
FROM measured
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a classifier trained with one fifth of the labels held out."""
    docs = repartition_to_cores(_read_documents(spark, data_dir))
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % HELD_OUT_ONE_IN == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores = train_toxicity(with_labels(docs, labels)).score(docs)
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 50-byte substrings that occur in an earlier document and summarize each document's remaining text."""
    deduped = remove_earlier_matches(
        repartition_to_cores(_read_documents(spark, data_dir)), min_bytes=50
    )
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        digest,
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how common its alignments are in the corpus."""
    paths = (tokenizer_path(name=name) for name in ALIGNED_FILES)
    aligned = align_tokenizers(
        repartition_to_cores(_read_documents(spark, data_dir)), *paths
    )
    return aligned.withColumn(
        "groups_sha256", expr("if(n_groups = 0, '', sha2(groups, 256))")
    ).drop("groups")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 two- or three-word collocations per language, ranked by association score."""
    return mine_collocations(
        repartition_to_cores(_read_documents(spark, data_dir)),
        min_count=10,
        max_words=3,
        n_best=2000,
    )


BEST_PHRASES_SQL = r"""
WITH texts AS (
    SELECT coalesce(lang, 'und') AS lang,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
),
pieces AS (
    SELECT lang, row_number() OVER () AS piece_no, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array(body, '[.,;:!?\x0A-\x0D]')) AS piece FROM texts)
),
words AS (SELECT lang, piece_no, unnest(words) AS w1, unnest(range(len(words))) AS place FROM pieces),
places AS (
    SELECT lang, w1, lead(w1) OVER own AS w2, lead(w1, 2) OVER own AS w3 FROM words
    WINDOW own AS (PARTITION BY piece_no ORDER BY place)
),
counts AS (
    SELECT lang, phrase, count(*) AS f
    FROM (SELECT lang, unnest([w1, w1 || ' ' || w2, w1 || ' ' || w2 || ' ' || w3]) AS phrase FROM places)
    WHERE phrase IS NOT NULL GROUP BY ALL HAVING f >= 10
),
cuts AS (
    SELECT lang, phrase, f AS a, k, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS rest
    FROM (SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, len(words))) AS k FROM counts)
),
scored AS (
    SELECT cuts.*, heads.f AS l, rests.f AS r, (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts JOIN counts heads ON (heads.lang, heads.phrase) = (cuts.lang, head)
    JOIN counts rests ON (rests.lang, rests.phrase) = (cuts.lang, rest)
),
weakest AS (
    FROM scored ANTI JOIN (SELECT lang, unnest([head, rest]) AS part, a AS f FROM cuts) longer
    ON longer.lang = scored.lang AND part = phrase AND 100 * f >= 50 * a
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, count(*) AS n FROM words GROUP BY lang) USING (lang) QUALIFY rank <= 2000
"""
