"""Data ingestion jobs: CSV parsing, table profiling and pre-run validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators import features, profiling, validity
from foldwise.plans.requests import validate_requests
from foldwise.queries import sql_parts as sql
from foldwise.queries.datasets import (
    N_FOLDS,
    OPTIONAL_TESTS,
    REFERRAL,
    ROUTINE_TESTS,
    UPLOAD_LAYOUT,
    WORKOUT_FEATURES,
    create_model_store,
)
from foldwise.runtime import scratch_folder
from foldwise.sources import model_store, uploads
from foldwise.sources.tables import (
    read_csv,
    read_table,
    repartition_to_cores,
    write_csv,
)


def _read_lines_and_headers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, data_dir, "upload_lines")
    return repartition_to_cores(lines.filter("line_no != 1")), lines.filter(
        "line_no = 1"
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploads into a typed table, quarantine invalid lines, and return every data line with its status."""
    parsed_df = uploads.parse_lines(
        *_read_lines_and_headers(spark, data_dir), UPLOAD_LAYOUT
    )
    stored_df = uploads.store_parsed(
        parsed_df.withColumnRenamed("Sex", "sex"), scratch_folder(spark, "uploads")
    )
    return stored_df.drop("line_text")


TYPED_UPLOADS_SQL = f"SELECT file_id, line_no, status, id, sex, {', '.join(WORKOUT_FEATURES)} FROM {sql.TYPED_UPLOADS}"


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file from all of its well-formed lines."""
    return uploads.infer_column_types(*_read_lines_and_headers(spark, data_dir))


UPLOAD_TYPES_SQL = f"""
    WITH cells AS (
        SELECT file_id, line_no, line_text, len(fields) AS width, unnest(fields) AS text,
               (generate_subscripts(fields, 1) - 1)::INT AS column_no
        FROM {sql.UPLOAD_FIELDS}),
    data AS (SELECT *, nullif(text, '') AS value FROM cells WHERE line_no != 1)
    SELECT file_id, column_no, h.text AS column_name, count(d.text) - count(value) AS n_empty, count(value) AS n_values,
           CASE WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
                WHEN bool_and(regexp_full_match(value, '{sql.INTEGER}'))
                     AND count(try_cast(value AS BIGINT)) = count(value) THEN 'bigint'
                WHEN bool_and(regexp_full_match(lower(value), '{sql.DECIMAL}|[+-]?(nan|inf)')) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM (SELECT * FROM cells WHERE line_no = 1 AND line_text != '') h
    LEFT JOIN data d USING (file_id, width, column_no) GROUP BY ALL"""


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the workouts to CSV and read them back. The round trip must be lossless."""
    workouts = read_table(spark, data_dir, "workouts")
    path = scratch_folder(spark, "workouts-csv")
    write_csv(repartition_to_cores(workouts), path)
    return read_csv(spark, path, workouts.schema)


ALL_WORKOUTS_SQL = "SELECT * FROM workouts"


def table_shape_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five workouts with the table's row and column counts."""
    return profiling.shape_and_preview(read_table(spark, data_dir, "workouts"))


PREVIEW_SQL = "SELECT *, count(*) OVER () AS n_rows, 16 AS n_columns FROM workouts ORDER BY id LIMIT 5"


def check_training_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ``screenings`` column: its role in training, missing value counts and value range."""
    return profiling.profile_columns(
        read_table(spark, data_dir, "screenings"), REFERRAL.target
    )


def _column_profile_sql(position: int, name: str) -> str:
    role = {"id": "id", "sex": "refused", "outcome": "target", "kfold": "fold"}.get(
        name, "feature"
    )
    finite_expr, raw_expr = (
        (sql.finite(name), name) if role == "feature" else ("NULL::DOUBLE", "NULL")
    )
    return f"""SELECT '{name}' AS column_name, {position} AS column_no, '{role}' AS column_role,
                      count(*) - count({name}) AS n_null, count({raw_expr}) - count({finite_expr}) AS n_not_finite,
                      min({finite_expr}) AS min_value, max({finite_expr}) AS max_value, min_value = max_value AS is_constant
               FROM screenings"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(position, name)
    for position, name in enumerate(
        ("id", "sex", *ROUTINE_TESTS, *OPTIONAL_TESTS, "outcome", "kfold")
    )
)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each screening to a 0/1 label and an ordered feature array of doubles for training."""
    screenings = read_table(spark, data_dir, "screenings")
    return features.feature_matrix(
        screenings, REFERRAL.target, REFERRAL.classes, REFERRAL.exclude
    )


FEATURE_MATRIX_SQL = f"""
    SELECT id, kfold, CASE outcome WHEN 'refer' THEN 1 WHEN 'clear' THEN 0 END AS label,
           [{", ".join(map(sql.finite, ROUTINE_TESTS + OPTIONAL_TESTS))}] AS features
    FROM screenings"""


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training workouts and the new workouts before scoring."""
    workouts, new_workouts = (
        read_table(spark, data_dir, name) for name in ("workouts", "new_workouts")
    )
    return validity.feature_drift(workouts, new_workouts, WORKOUT_FEATURES)


FEATURE_DRIFT_SQL = f"""
    WITH cells AS (
        SELECT feature_name, is_new, {sql.feature_value("feature_name")} AS x
        FROM (SELECT *, 0 AS is_new FROM workouts UNION ALL BY NAME SELECT *, 1 AS is_new FROM new_workouts),
             (SELECT unnest({sql.FEATURE_LIST}) AS feature_name)),
    present AS (
        SELECT *, abs({sql.safe_divide("sum(is_new) OVER so_far", "sum(is_new) OVER whole")}
                      - {sql.safe_divide("sum(1 - is_new) OVER so_far", "sum(1 - is_new) OVER whole")}) AS gap,
               x BETWEEN min(x) FILTER (is_new = 0) OVER whole AND max(x) FILTER (is_new = 0) OVER whole AS inside
        FROM cells WHERE x IS NOT NULL
        WINDOW whole AS (PARTITION BY feature_name), so_far AS (PARTITION BY feature_name ORDER BY x))
    SELECT * REPLACE (coalesce(n_outside, 0) AS n_outside)
    FROM (SELECT feature_name, avg((x IS NULL)::INT) FILTER (is_new = 0) AS train_missing_share,
                 avg((x IS NULL)::INT) FILTER (is_new = 1) AS new_missing_share FROM cells GROUP BY ALL)
    LEFT JOIN (SELECT feature_name, max(gap) AS ks_distance, count(*) FILTER (inside IS NOT true) AS n_outside
               FROM present GROUP BY ALL) USING (feature_name)"""


def check_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run request, returning its first error or the number of fits it requires."""
    return validate_requests(
        read_table(spark, data_dir, "run_settings"), targets=("calories", "strained")
    )


REQUEST_STATUS_SQL = """
    WITH typed AS (
        SELECT *, CASE WHEN regexp_full_match(fold, ' *[0-9]{1,9} *') THEN fold::INT END AS chosen,
               CASE WHEN regexp_full_match(total_folds, ' *[0-9]{1,9} *') THEN total_folds::INT END AS total
        FROM run_settings)
    SELECT request_id,
           CASE WHEN (model_name != '' AND model_version != '' AND target_column != '' AND total_folds != ''
                      AND eval_metric != '') IS NOT true THEN 'missing_setting'
                WHEN (total >= 2 AND (fold IS NULL OR chosen < total)) IS NOT true THEN 'bad_folds'
                WHEN target_column NOT IN ('calories', 'strained') THEN 'unknown_target'
                WHEN NOT regexp_full_match(model_name,
                     '(randomforest|extratrees|gradientboost|newtonboost)_(clf|reg)|svm|logistic_clf|nb_clf')
                     THEN 'unknown_model'
                WHEN eval_metric NOT IN ('accuracy', 'f1', 'precision', 'recall', 'auc', 'logloss', 'rmse', 'rmsle')
                     THEN 'unknown_metric'
                ELSE 'ok' END AS status,
           CASE WHEN status != 'ok' THEN 0 WHEN fold IS NULL THEN total ELSE 1 END AS n_fits
    FROM typed"""


def check_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which saved model versions have all five folds and require only the workout features."""
    return model_store.check_version_readiness(
        read_table(spark, data_dir, "saved_models"), N_FOLDS, WORKOUT_FEATURES
    )


VERSION_READINESS_SQL = f"""
    SELECT {sql.RUN}, list_filter([0, 1, 2, 3, 4], lambda f: f NOT IN folds) AS missing_folds,
           list_sort(list_filter(folds, lambda f: f NOT BETWEEN 0 AND 4)) AS extra_folds,
           list_sort(list_filter(list_distinct(needed), lambda name: name NOT IN {sql.FEATURE_LIST}))
               AS absent_features,
           len(missing_folds) + len(absent_features) = 0 AS ready
    FROM (SELECT {sql.RUN}, list(fold) AS folds,
                 flatten(list(CASE WHEN fold BETWEEN 0 AND 4 THEN feature_names ELSE [] END)) AS needed
          FROM {sql.LATEST_SAVES} GROUP BY ALL)"""


def model_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all saved models into an empty model store and return the stored feature lists."""
    saves = read_table(spark, data_dir, "saved_models")
    store = create_model_store(spark)
    store.apply(saves)
    save_counts = (
        saves.groupBy(*model_store.MODEL_KEY_COLUMNS)
        .count()
        .withColumnRenamed("count", "n_saves")
    )
    return model_store.explode_feature_lists(store.saves()).join(
        save_counts, model_store.MODEL_KEY_COLUMNS
    )


STORED_FEATURES_SQL = f"""
    SELECT model_name, fold, model_version, (generate_subscripts(feature_names, 1) - 1)::INT AS feature_no,
           unnest(feature_names) AS feature_name, concat_ws('_', model_name, fold, model_version) AS model_key,
           save_id, n_saves
    FROM {sql.LATEST_SAVES}
    JOIN (SELECT {sql.RUN}, fold, count(*) AS n_saves FROM saved_models GROUP BY ALL) USING ({sql.RUN}, fold)"""
