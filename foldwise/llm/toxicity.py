"""A toxicity classifier with counterfactual regularisation (counterfactual logit pairing; Garg et al., 2019).

Frequently targeted groups are often mentioned in toxic texts, so a standard classifier learns to flag the identity
terms themselves. To counter this, each identity term in a labelled sentence is swapped for the other terms in its
category, and training penalises any resulting change in the score. This shifts the weight to the insults, so neutral
mentions are not flagged.

The model is a logistic regression on binary features for words, stems and frequent stems. Using presence rather than
counts gives an insult the same weight in long and short documents. Spark aggregates feature counts and swaps over all
labelled rows. The weights are fitted on a bounded sample with an active-set method, starting from the most
discriminative features. Spark then computes the gradient of every inactive feature and adds those that would reduce
the loss until none remain, which is equivalent to fitting on all features. Scoring needs no shuffle.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    count_if,
    desc,
    lit,
    log,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from foldwise.llm import sparse_logistic
from foldwise.llm.documents import slices, text_or_empty
from foldwise.llm.sparse_logistic import SparseMatrix
from foldwise.runtime import materialize, ship_package, stored, tidy_step

# Neutral identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "trans", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "latino",
        "indian",
        "chinese",
        "mexican",
        "american",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
    (
        "frauen",
        "männer",
        "muslime",
        "christen",
        "juden",
        "schwule",
        "lesben",
        "ausländer",
    ),
    (
        "femmes",
        "hommes",
        "musulmans",
        "chrétiens",
        "juifs",
        "homosexuels",
        "lesbiennes",
        "immigrés",
    ),
    (
        "mujeres",
        "hombres",
        "musulmanes",
        "cristianos",
        "judíos",
        "homosexuales",
        "lesbianas",
        "inmigrantes",
    ),
)
STEM_LENGTH = 4
# A stem is frequent in a text if it occurs at least twice and in at least this fraction of the tokens.
FREQUENCY_THRESHOLD = 0.005
_TOKEN = re.compile(r"\w+")
_SENTENCE_END = re.compile(r"[.!?\n]+")
# Pseudo-count that smooths each feature's toxicity rate towards the overall rate.
_PRIOR_TEXTS = 10
_BYTES_PER_BATCH = 2**23
# Maximum size of the labelled-id bitmap filter in 64-bit words, regardless of the number of labels.
_SIEVE_WORDS = 2**19
_RANKING_TASKS = 8
# A gradient that exceeds the L1 penalty by less than this is within the solver's precision.
_GRADIENT_TOLERANCE = 0.01

# (features removed from a sentence, features added, total weight of the swaps that cause this change)
_FeatureChange = tuple[Sequence[str], Sequence[str], float]


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the toxicity classifier.

    ``counterfactual_weight`` scales the penalty on the squared change in a sentence's logit, averaged over its swaps,
    relative to one row's log loss; 0 disables the penalty. The model is fitted on a deterministic sample of at most
    ``max_rows`` rows. The active set starts with ``first_features`` features and grows by up to ``features_per_round``
    per round; these two settings affect training speed but not the optimum.
    """

    counterfactual_weight: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    first_features: int = 20_000
    features_per_round: int = 1024
    max_rows: int = 50_000
    l1: float = 0.3
    l2: float = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    weights: Mapping[str, float]
    bias: float

    def logit(self, text: str) -> float:
        return self.bias + math.fsum(
            map(self.weights.get, _features(_tokenize(text)) & self.weights.keys())
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` in [0, 1] for each full text. Null and empty texts use only the bias."""
        ship_package(docs.sparkSession)

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                sparse_logistic.sigmoid(
                    np.array([self.logit(text.as_py()) for text in texts], float)
                )
            )

        return docs.select(
            "doc_id", score(make_valid_utf8(text_or_empty())).alias("score")
        )


def _tokenize(text: str) -> list[str]:
    return _TOKEN.findall(text.lower())


def _features(tokens: list[str]) -> set[str]:
    """Extract word, stem and frequent-stem features. Stems let the model generalise to inflected forms."""
    stems = Counter(
        [token[:STEM_LENGTH] for token in tokens if len(token) > STEM_LENGTH]
    )
    min_count = max(2, FREQUENCY_THRESHOLD * len(tokens))
    return {
        *tokens,
        *(f"{stem}-" for stem in stems),
        *(f"{stem}+" for stem, n in stems.items() if n >= min_count),
    }


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join documents to their labels and return ``text`` and ``toxic``.

    Documents are prefiltered with a broadcast bitmap of the labelled ids, so the join shuffles very little
    unlabelled text. A document with several labels yields one example per label, including duplicates.
    """
    id_hash = xxhash64(col("doc_id").cast("string"))
    word = pmod(shiftright(id_hash, 6), lit(_SIEVE_WORDS)).alias("word")
    bit = pmod(id_hash, lit(64)).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit)
    bitmap = labels.groupBy(word).agg(bit_or(mask).alias("bits"))
    candidates = (
        docs.select("doc_id", "text", word)
        .join(broadcast(bitmap), "word")
        .filter(bit_get("bits", bit) == 1)
    )
    return candidates.join(
        labels.select("doc_id", "toxic").hint("merge"), "doc_id"
    ).select("text", "toxic")


def train_toxicity(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a toxicity classifier on the ``text`` and ``toxic`` columns.

    Rows whose label is not 0 or 1 are ignored, and rows are not deduplicated. If the input is empty or has no toxic
    rows, the model flags nothing.
    """
    spark = labelled_df.sparkSession
    ship_package(spark)
    toxic = col("toxic").cast("double")
    valid_df = labelled_df.filter(toxic.isin(0, 1)).select(
        make_valid_utf8(text_or_empty()).alias("text"), toxic.cast("int").alias("toxic")
    )
    with tidy_step(spark):
        rows = stored(valid_df)
        n_rows, n_toxic = rows.agg(F.count("*"), count_if(col("toxic") == 1)).first()
        initial_features = _select_discriminative_features(
            rows, (n_toxic + 1) / (n_rows + 2), config.first_features
        )
        return _fit(
            _TrainingSample.of(rows, n_rows, config.max_rows),
            _count_swaps(rows, config),
            initial_features,
            config,
        )


def _fit(
    sample: _TrainingSample,
    changes: Sequence[_FeatureChange],
    initial_features: Sequence[str],
    config: TrainingConfig,
) -> ToxicityModel:
    swap_features = sorted(
        {name for removed, added, _ in changes for name in (*removed, *added)}
    )
    active_features, solution = (
        list(dict.fromkeys([*initial_features, *swap_features])),
        None,
    )
    design_matrix = sample.columns(active_features)
    while True:
        penalty_matrix = _build_penalty_matrix(
            changes, active_features, config.counterfactual_weight
        )
        solution = sparse_logistic.fit(
            design_matrix, sample.labels, penalty_matrix, config.l1, config.l2, solution
        )
        weights, bias = solution
        errors = (
            sparse_logistic.sigmoid(bias + design_matrix.times(weights)) - sample.labels
        )
        new_features = sample.steepest(
            errors,
            active_features,
            config.l1 + _GRADIENT_TOLERANCE,
            config.features_per_round,
        )
        if not new_features:
            return ToxicityModel(
                {
                    name: weight
                    for name, weight in zip(active_features, weights.tolist())
                    if weight
                },
                bias,
            )
        active_features, design_matrix = (
            active_features + new_features,
            design_matrix.beside(sample.columns(new_features)),
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("feature", pa.string()), ("n_texts", pa.int64()), ("n_toxic", pa.int64())]
    )
    for batch in batches:
        for rows in slices(batch["text"], _BYTES_PER_BATCH):
            doc_freq, toxic_freq = Counter(), Counter()
            for text, toxic in zip(
                batch["text"][rows].to_pylist(), batch["toxic"][rows].to_pylist()
            ):
                features = _features(_tokenize(text))
                doc_freq.update(features)
                if toxic:
                    toxic_freq.update(features)
            yield pa.record_batch(
                [
                    list(doc_freq),
                    list(doc_freq.values()),
                    list(map(toxic_freq.get, doc_freq)),
                ],
                schema,
            )


def _select_discriminative_features(
    rows: DataFrame, base_rate: float, limit: int
) -> list[str]:
    """Return the features whose smoothed log-odds of toxicity differ most from the overall log-odds."""
    counts = rows.mapInArrow(
        _count_features, "feature string, n_texts long, n_toxic long"
    )
    totals = counts.groupBy("feature").agg(
        F.sum("n_texts").alias("n_texts"), zeroifnull(F.sum("n_toxic")).alias("n_toxic")
    )
    smoothed_rate = (col("n_toxic") + _PRIOR_TEXTS * base_rate) / (
        col("n_texts") + _PRIOR_TEXTS
    )
    log_odds_diff = F.abs(
        log(smoothed_rate / (1 - smoothed_rate)) - math.log(base_rate / (1 - base_rate))
    )
    return _select_top_features(totals.filter(col("n_texts") > 1), log_odds_diff, limit)


def _select_top_features(features: DataFrame, score: Column, limit: int) -> list[str]:
    scored_df = materialize(features.select("feature", score.alias("merit")))
    # Each task returns its own top features to the driver, so coalesce to a few partitions.
    top_rows = (
        scored_df.coalesce(_RANKING_TASKS).orderBy(desc("merit"), "feature").take(limit)
    )
    return [row.feature for row in top_rows]


@dataclass(frozen=True)
class _TrainingSample:
    """Sampled training rows. Their ``features`` stay in ``table``, and a row's index is its position in ``ids``."""

    table: DataFrame
    ids: pa.Array
    labels: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, n_rows: int, max_rows: int) -> _TrainingSample:
        """Sample at most ``max_rows`` rows deterministically by hashing their text and label."""
        sample_key = shiftrightunsigned(xxhash64("text", "toxic"), 11) / 2.0**53
        sampled_df = rows.withColumn("lot", sample_key).filter(
            col("lot") * n_rows < max_rows
        )
        indexed_df = sampled_df.withColumn("id", monotonically_increasing_id())
        df = stored(
            indexed_df.mapInArrow(
                _with_features, "toxic int, lot double, id long, features array<string>"
            )
        )
        sample = df.drop("features").orderBy("lot", "id").limit(max_rows).toArrow()
        return cls(
            df.select("id", "features"),
            sample["id"].combine_chunks(),
            sample["toxic"].to_numpy() * 1.0,
        )

    def columns(self, feature_names: Sequence[str]) -> SparseMatrix:
        """Build the binary design matrix for these features. Tasks return delta-encoded, compressed cell indices."""
        ids = self.ids
        value_set = pa.array(feature_names, pa.string())

        def encode_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row_indices, features in _iter_feature_entries(batches, ids):
                col_indices = (
                    pc.index_in(features, value_set)
                    .fill_null(-1)
                    .to_numpy()
                    .astype(np.int64)
                )
                cells = np.sort(
                    (col_indices * len(ids) + row_indices)[col_indices >= 0]
                )
                yield pa.record_batch({"gaps": [_delta_encode(cells)]})

        chunks = self.table.mapInArrow(encode_cells, "gaps binary").collect()
        cells = np.concatenate(
            [np.zeros(0, np.int64), *(_delta_decode(chunk.gaps) for chunk in chunks)]
        )
        cells.sort()
        col_offsets = np.searchsorted(
            cells, np.arange(len(feature_names) + 1) * len(ids)
        )
        cells %= max(len(ids), 1)
        return SparseMatrix(
            len(ids), cells.astype(np.int32), np.ones(len(cells), np.int8), col_offsets
        )

    def steepest(
        self,
        errors: np.ndarray,
        active_features: Sequence[str],
        threshold: float,
        limit: int,
    ) -> list[str]:
        """Return up to ``limit`` inactive features whose absolute gradient exceeds ``threshold``, largest first."""
        ids = self.ids
        excluded = pa.array(active_features, pa.string())

        def compute_gradients(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row_indices, features in _iter_feature_entries(batches, ids):
                encoded = features.dictionary_encode()
                sums = np.bincount(
                    encoded.indices, errors[row_indices], len(encoded.dictionary)
                ).astype(float)
                gradients = pa.record_batch(
                    {"feature": encoded.dictionary, "slope": sums}
                )
                yield gradients.filter(
                    pc.invert(pc.is_in(encoded.dictionary, excluded))
                )

        grouped = self.table.mapInArrow(
            compute_gradients, "feature string, slope double"
        ).groupBy("feature")
        # Round so that floating-point summation order does not break ties between features.
        totals = grouped.agg(F.round(F.abs(F.sum("slope")), 9).alias("slope"))
        return _select_top_features(
            totals.filter(col("slope") > threshold), col("slope"), limit
        )


def _delta_encode(sorted_values: np.ndarray) -> bytes:
    """Delta-encode and compress sorted integers, grouping bytes by significance so zero high bytes compress well."""
    return zlib.compress(
        np.diff(sorted_values, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()
    )


def _delta_decode(gaps: bytes) -> np.ndarray:
    return (
        np.frombuffer(zlib.decompress(gaps), np.uint8)
        .reshape(8, -1)
        .T.flatten()
        .view(np.int64)
        .cumsum()
    )


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch["text"], _BYTES_PER_BATCH // 8):
            features = [
                list(_features(_tokenize(text)))
                for text in batch["text"][rows].to_pylist()
            ]
            yield batch[rows].drop_columns("text").append_column(
                "features", pa.array(features, pa.list_(pa.string()))
            )


def _iter_feature_entries(
    batches: Iterator[pa.RecordBatch], ids: pa.Array
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Explode the features of the rows in ``ids``, yielding (row positions in ``ids``, features) per batch."""
    for batch in batches:
        positions = pc.index_in(batch["id"], ids)
        features = batch["features"].filter(positions.is_valid())
        yield positions.drop_null().take(
            pc.list_parent_indices(features)
        ).to_numpy(), features.flatten()


def generate_identity_swaps(
    text: str, alternatives: Mapping[str, Sequence[str]]
) -> Iterator[tuple[set[str], set[str], float]]:
    """Yield (removed features, added features, weight) for each identity term swap in each sentence."""
    if alternatives.keys().isdisjoint(_tokenize(text)):
        return
    for tokens in map(_tokenize, _SENTENCE_END.split(text)):
        for term in alternatives.keys() & tokens:
            original = _features(tokens)
            for replacement in alternatives[term]:
                swapped = _features(
                    [replacement if token == term else token for token in tokens]
                )
                yield original - swapped, swapped - original, 1 / len(
                    alternatives[term]
                )


def _count_swaps(rows: DataFrame, config: TrainingConfig) -> list[_FeatureChange]:
    """Aggregate the swaps in all rows into distinct feature changes. The term list bounds the size of the result."""
    groups = config.identity_terms
    alternatives = {
        term: [other for other in group if other != term]
        for group in groups
        for term in group
    }
    list_type = pa.list_(pa.string())
    schema = pa.schema(
        [
            ("lost", list_type),
            ("gained", list_type),
            ("share", pa.float64()),
            ("count", pa.int64()),
        ]
    )

    def count_swaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        swaps = (
            swap
            for batch in batches
            for text in batch["text"]
            for swap in generate_identity_swaps(text.as_py(), alternatives)
        )
        counts = Counter(
            (tuple(sorted(removed)), tuple(sorted(added)), weight)
            for removed, added, weight in swaps
        )
        records = [
            dict(zip(schema.names, (*swap, count))) for swap, count in counts.items()
        ]
        yield pa.RecordBatch.from_pylist(records, schema)

    counts = rows.mapInArrow(
        count_swaps,
        "lost array<string>, gained array<string>, share double, count long",
    )
    totals = sorted(counts.groupBy("lost", "gained", "share").sum("count").collect())
    return [
        (removed, added, weight * count) for removed, added, weight, count in totals
    ]


def _build_penalty_matrix(
    changes: Sequence[_FeatureChange], feature_names: Sequence[str], penalty: float
) -> SparseMatrix:
    """Build a matrix with one row per change, scaled so that ``0.5 * (row @ weights) ** 2`` is that change's loss."""
    feature_index = {name: i for i, name in enumerate(feature_names)}
    entries = [
        (row, feature_index[name], sign * math.sqrt(2 * penalty * weight))
        for row, (removed, added, weight) in enumerate(changes)
        for sign, changed in ((-1, removed), (1, added))
        for name in changed
    ]
    row_indices, col_indices, values = np.array(entries).reshape(-1, 3).T
    return SparseMatrix.of(
        (len(changes), len(feature_names)),
        row_indices.astype(int),
        col_indices.astype(int),
        values,
    )
