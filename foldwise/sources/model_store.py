"""Storage for per-fold models, as a table with one row per save.

Each row holds a model's parameters and ordered feature list as plain values that any Parquet reader can load. For
models that grow with the data, such as forests, the row is a manifest that references a table written by executors.
Names and versions are matched exactly, and the highest ``save_id`` per (name, fold, version) takes precedence.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    desc,
    expr,
    flatten,
    lit,
    md5,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise import filesystem
from foldwise.models.base import Model, ModelParameters
from foldwise.models.preparation import restore
from foldwise.models.presets import get_learner
from foldwise.runtime import create_small_dataframe

SAVE_SCHEMA = """
    save_id bigint, model_name string, fold int, model_version string,
    feature_names array<string>, bias double, weights array<double>,
    nodes array<struct<tree_no: int, node_no: int, feature_name: string, threshold: double,
                       missing_left: boolean, leaf_value: double>>,
    files string, left_numbers array<int>, classes array<string>, settings string, manifest string
"""
MODEL_KEY_COLUMNS = ["model_name", "fold", "model_version"]
VERSION_KEY_COLUMNS = ["model_name", "model_version"]
# Number of extra folds to precompute partition keys for, since a run saves its folds one at a time.
_PREFETCH_KEYS = 16


def model_key(model_name: str, fold: int, version: str) -> str:
    return f"{model_name}_{fold}_{version}"


def folder_name(*parts: Column) -> Column:
    """Build a readable directory name that is unique to ``parts``, even on case-insensitive storage."""
    string_parts = array(*(part.cast("string") for part in parts))
    slug = regexp_replace(array_join(string_parts, "_"), r"[^A-Za-z0-9_.]", "-").substr(
        1, 100
    )
    return concat_ws("-", slug, md5(to_json(string_parts)).substr(1, 16))


def get_latest_saves(saves: DataFrame) -> DataFrame:
    recency_rank = row_number().over(
        Window.partitionBy(*MODEL_KEY_COLUMNS).orderBy(desc("save_id"))
    )
    return saves.withColumn("_age", recency_rank).where("_age = 1").drop("_age")


def load_versions(saves: DataFrame) -> dict[tuple[str, str], dict[int, Model]]:
    """Load the latest models onto the driver, keyed by (name, version) and then fold. Filter ``saves`` first."""
    # Externally produced tables may lack the optional columns.
    missing_fields = [
        field
        for field in StructType.fromDDL(SAVE_SCHEMA)
        if field.name not in saves.columns
    ]
    aligned_df = saves.select(
        "*",
        *(lit(None).cast(field.dataType).alias(field.name) for field in missing_fields),
    )
    latest = get_latest_saves(aligned_df).toArrow()
    versions: dict[tuple[str, str], dict[int, Model]] = {}
    for i, row in enumerate(latest.drop_columns(["nodes", "left_numbers"]).to_pylist()):
        nodes, left_numbers = (
            latest[name][i].values or None for name in ("nodes", "left_numbers")
        )
        base_params = tuple(row["feature_names"]), row["bias"], row["weights"], nodes
        params = ModelParameters(
            *base_params,
            row["files"],
            left_numbers,
            row["classes"],
            json.loads(row["manifest"] or "null"),
        )
        fold_models = versions.setdefault((row["model_name"], row["model_version"]), {})
        fold_models[row["fold"]] = restore(get_learner(row["model_name"]), params)
    return {
        version: dict(sorted(fold_models.items()))
        for version, fold_models in sorted(versions.items())
    }


def find_models(
    saves: DataFrame, model_name: str, version: str, folds: Iterable[int]
) -> dict[int, Model]:
    """Load the models for ``folds``, omitting folds that have not been saved."""
    get_learner(model_name)
    matches_version = (col("model_name") == model_name) & (
        col("model_version") == version
    )
    return load_versions(saves.where(matches_version & col("fold").isin(*folds))).get(
        (model_name, version), {}
    )


def load_ensemble(
    saves: DataFrame, model_name: str, version: str, n_folds: int
) -> list[Model]:
    """Load the models for folds 0 to ``n_folds - 1``, raising ``LookupError`` if any is missing."""
    models = find_models(saves, model_name, version, range(n_folds))
    if missing := [
        model_key(model_name, fold, version)
        for fold in range(n_folds)
        if fold not in models
    ]:
        raise LookupError(f"no saved model {', '.join(missing)}")
    return list(models.values())


def check_version_readiness(
    saves: DataFrame, n_folds: int, available_features: Sequence[str]
) -> DataFrame:
    """Report each saved version's missing folds, extra folds and unavailable features, and whether it is ``ready``."""
    in_range = col("fold").between(0, n_folds - 1)
    missing_features = when(
        in_range, array_except("feature_names", lit(list(available_features)))
    )
    return (
        get_latest_saves(saves)
        .groupBy(*VERSION_KEY_COLUMNS)
        .agg(
            collect_set("fold").alias("folds"),
            flatten(collect_list(missing_features)).alias("absent"),
        )
        .selectExpr(
            *VERSION_KEY_COLUMNS,
            f"array_except(sequence(0, {n_folds - 1}), folds) AS missing_folds",
            f"sort_array(array_except(folds, sequence(0, {n_folds - 1}))) AS extra_folds",
            "sort_array(array_distinct(absent)) AS absent_features",
        )
        .withColumn(
            "ready", expr("size(missing_folds) = 0 AND size(absent_features) = 0")
        )
    )


def explode_feature_lists(saves: DataFrame) -> DataFrame:
    """Explode each save's ordered feature list into one row per feature."""
    return saves.select(
        *MODEL_KEY_COLUMNS,
        posexplode("feature_names").alias("feature_no", "feature_name"),
        concat_ws("_", *MODEL_KEY_COLUMNS).alias("model_key"),
        "save_id",
    )


class ModelStore:
    """A directory of saved models, partitioned by model key.

    Each model is written to a hidden staging file and committed by renaming it over the previous file for its key.
    Interrupted saves are never visible, other keys are unaffected, and a corrupt committed file raises an error.
    Auxiliary tables are written first, to a new directory under ``_files``, and are not deleted when a save is replaced.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._known_keys: dict[tuple[str, str], list[str]] = {}

    @property
    def drafts(self) -> ModelStore:
        """A separate store for partially trained models, hidden from scoring jobs."""
        draft_store = ModelStore(self.spark, f"{self.folder}/_work/drafts")
        draft_store._known_keys = self._known_keys
        return draft_store

    def saves(self) -> DataFrame:
        return get_latest_saves(self._read().drop("key"))

    def saves_of(
        self, model_name: str, version: str, folds: Iterable[int]
    ) -> DataFrame:
        """Return the saves for ``folds``. Partition pruning skips the files of all other models."""
        return (
            self._read()
            .where(col("key").isin(self._keys(model_name, version, folds)))
            .drop("key")
        )

    def _read(self) -> DataFrame:
        schema = f"{SAVE_SCHEMA}, key string"
        if not filesystem.exists(self.spark, self.folder):
            return create_small_dataframe(self.spark, [], schema)
        # Resolve auxiliary files against the store's current location, in case it has moved since they were written.
        files_path = concat(
            lit(f"{self.folder}/_files/"), substring_index("files", "/", -1)
        )
        return (
            self.spark.read.schema(schema)
            .parquet(self.folder)
            .withColumn("files", files_path)
        )

    def _keys(self, model_name: str, version: str, folds: Iterable[int]) -> list[str]:
        folds, cached_keys = list(folds), self._known_keys.get(
            (model_name, version), []
        )
        if max(folds, default=0) >= len(cached_keys):
            fold_ids = sequence(lit(0), lit(2 * max(folds, default=0) + _PREFETCH_KEYS))
            keys = transform(
                fold_ids, lambda fold: folder_name(lit(model_name), fold, lit(version))
            )
            cached_keys = self._known_keys[model_name, version] = (
                self.spark.sql("VALUES (0)").select(keys).first()[0]
            )
        return [cached_keys[fold] for fold in folds]

    def save(
        self,
        model_name: str,
        version: str,
        models: Mapping[int, Model],
        settings: Mapping | None = None,
    ) -> None:
        """Commit models one at a time, overwriting any existing model with the same name, fold and version.

        ``settings`` describes the training run and can be read back with ``settings_of``.
        """
        schema = to_arrow_schema(StructType.fromDDL(SAVE_SCHEMA))
        for (fold, model), key in zip(
            models.items(), self._keys(model_name, version, models)
        ):
            params = model.parameters(f"{self.folder}/_files/{uuid.uuid4().hex}")
            buffer = pa.BufferOutputStream()
            row = _to_arrow_row(
                schema,
                (time.time_ns() // 1000, model_name, fold, version),
                params,
                settings,
            )
            pq.write_table(row, buffer)
            staging_path = f"{self.folder}/key={key}/_{uuid.uuid4().hex}.unfinished"
            filesystem.write_bytes(
                self.spark, staging_path, buffer.getvalue().to_pybytes()
            )
            filesystem.commit_file(
                self.spark, staging_path, f"{self.folder}/key={key}/model.parquet"
            )

    def settings_of(
        self, model_name: str, version: str, folds: Iterable[int]
    ) -> dict[int, dict]:
        """Return the training settings for ``folds``, omitting folds that have not been saved."""
        rows = (
            get_latest_saves(self.saves_of(model_name, version, folds))
            .select("fold", "settings")
            .collect()
        )
        return {fold: json.loads(settings or "{}") for fold, settings in sorted(rows)}

    def apply(self, saves: DataFrame) -> None:
        """Upsert a table of saves. Only new keys and higher ``save_id`` values are written, so replays are no-ops."""
        stored_ids = (
            self._read()
            .groupBy(*MODEL_KEY_COLUMNS)
            .agg(F.max("save_id").alias("stored_id"))
        )
        updates = (
            get_latest_saves(saves)
            .join(stored_ids, MODEL_KEY_COLUMNS, "left")
            .where("stored_id IS NULL OR save_id > stored_id")
        )
        writer = updates.select(
            *saves.columns, folder_name(*map(col, MODEL_KEY_COLUMNS)).alias("key")
        ).write.partitionBy("key")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.folder
        )

    def load_ensemble(self, model_name: str, version: str, n_folds: int) -> list[Model]:
        return load_ensemble(
            self.saves_of(model_name, version, range(n_folds)),
            model_name,
            version,
            n_folds,
        )


def _to_arrow_row(
    schema: pa.Schema, key: tuple, params: ModelParameters, settings: Mapping | None
) -> pa.Table:
    def to_list_array(name: str, values: pa.Array | None) -> pa.Array:
        dtype = schema.field(name).type
        return (
            pa.nulls(1, dtype)
            if values is None
            else pa.ListArray.from_arrays([0, len(values)], values, dtype)
        )

    base_columns = [
        [value] for value in (*key, params.feature_names, params.bias, params.weights)
    ]
    nodes = to_list_array("nodes", params.nodes)
    left_numbers = to_list_array("left_numbers", params.left_numbers)
    json_columns = [
        [json.dumps(metadata) if metadata else None]
        for metadata in (settings, params.manifest)
    ]
    return pa.table(
        [
            *base_columns,
            nodes,
            [params.files],
            left_numbers,
            [params.classes],
            *json_columns,
        ],
        schema=schema,
    )
