"""Queries that score workouts with the per-fold models in the ``saved_models`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from foldwise.operators import scoring
from foldwise.operators.blending import rank_blend
from foldwise.operators.evaluation import evaluate
from foldwise.operators.ordering import latest_rows
from foldwise.plans.prediction import predict_all_versions, write_submission
from foldwise.queries import sql_parts as sql
from foldwise.queries.datasets import N_FOLDS, saved_ensemble
from foldwise.runtime import scratch_folder
from foldwise.sources.tables import read_table, repartition_to_cores


def _read_new_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "new_workouts")


def _create_submission(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    models = saved_ensemble(spark, data_dir, model_name)
    scores_df = scoring.submission(
        repartition_to_cores(_read_new_workouts(spark, data_dir)), models
    )
    return write_submission(scores_df, scratch_folder(spark, "submission"))


def score_probability_per_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new workout's strain probability with every fold model of logistic regression v2."""
    models = saved_ensemble(spark, data_dir, "logistic_clf", "v2")
    return scoring.scores_per_fold(
        _read_new_workouts(spark, data_dir), models, ["id", "revision"]
    )


FOLD_SCORES_SQL = f"""
    SELECT id, revision, unnest([0, 1, 2, 3, 4]) AS fold, unnest(scores) AS score
    FROM {sql.ensemble_scores("new_workouts", "logistic_clf", "v2")}"""


def score_margin_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a submission from five SVMs, applying a sigmoid to each margin before averaging."""
    return _create_submission(spark, data_dir, "svm")


MARGIN_SUBMISSION_SQL = (
    f"SELECT id, target FROM {sql.ensemble_scores('new_workouts', 'svm')}"
)


def _tree_submission_sql(model_name: str, fold_score_sql: str) -> str:
    feature_sql = sql.feature_value("feature_name")
    return f"""
        WITH RECURSIVE models AS (
            SELECT * FROM {sql.LATEST_SAVES}
            WHERE model_name = '{model_name}' AND model_version = 'v1' AND fold BETWEEN 0 AND 4),
        tree_nodes AS (SELECT fold, unnest(nodes, recursive := true) FROM models),
        numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM new_workouts),
        walk AS (
            SELECT row_no, fold, tree_no, node_no FROM numbered, tree_nodes WHERE node_no = 1
            UNION ALL
            SELECT row_no, fold, tree_no, 2 * node_no + (NOT coalesce({feature_sql} <= threshold, missing_left))::INT
            FROM walk JOIN tree_nodes USING (fold, tree_no, node_no) JOIN numbered USING (row_no)
            WHERE feature_name IS NOT NULL),
        reached AS (
            SELECT row_no, fold, sum(leaf_value) AS total, avg(leaf_value) AS mean
            FROM walk JOIN tree_nodes USING (fold, tree_no, node_no) WHERE feature_name IS NULL GROUP BY ALL)
        SELECT id, CASE WHEN count(score) = 5 THEN avg(score) END AS target
        FROM (SELECT row_no, id, {fold_score_sql} AS score
              FROM reached JOIN numbered USING (row_no) JOIN (SELECT * EXCLUDE nodes FROM models) USING (fold))
        GROUP BY row_no, id"""


def score_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a calorie submission from five boosted models; missing values follow the learned default branch."""
    return _create_submission(spark, data_dir, "newtonboost_reg")


BOOSTED_SUBMISSION_SQL = _tree_submission_sql("newtonboost_reg", "bias + total")


def score_forest_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a strain probability submission from five random forests; rows with a missing feature score null."""
    return _create_submission(spark, data_dir, "randomforest_clf")


FOREST_SUBMISSION_SQL = _tree_submission_sql(
    "randomforest_clf",
    f"CASE WHEN list_filter(feature_names, lambda name: {sql.feature_value('name')} IS NULL) = [] THEN mean END",
)


def score_all_linear_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a submission for each saved linear model version that has all folds and uses only workout features."""
    saved_models_df = read_table(spark, data_dir, "saved_models")
    output_dir = scratch_folder(spark, "submissions")
    workouts_df = _read_new_workouts(spark, data_dir).drop("revision", "member_id")
    return predict_all_versions(
        workouts_df, saved_models_df, ["logistic_clf", "svm"], N_FOLDS, output_dir
    )


LINEAR_SUBMISSIONS_SQL = f"""
    SELECT {sql.RUN}, id, target FROM {sql.linear_scores("new_workouts", "model_name IN ('logistic_clf', 'svm')")}"""


def fold_disagreement_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 new workouts with the widest score range across the five logistic regression models."""
    models = saved_ensemble(spark, data_dir, "logistic_clf")
    return scoring.top_disagreements(
        _read_new_workouts(spark, data_dir), models, ["id", "revision"], 100
    )


TOP_DISAGREEMENTS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY spread DESC, id, revision))::INT AS place, *
    FROM (SELECT DISTINCT id, revision, list_min(scores) AS min_score, list_max(scores) AS max_score,
                 max_score - min_score AS spread, target
          FROM {sql.ensemble_scores("new_workouts", "logistic_clf")} WHERE target IS NOT NULL)
    QUALIFY place <= 100"""


def blend_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a submission by rank-averaging the logistic and SVM ensembles, since their score scales differ."""
    model_names = ["logistic_clf", "svm"]
    scored_df = _read_new_workouts(spark, data_dir)
    for name in model_names:
        scored_df = scoring.with_ensemble_score(
            scored_df, saved_ensemble(spark, data_dir, name), name
        )
    latest_df = latest_rows(
        scored_df.select("id", "revision", *model_names), ["id"], "revision"
    )
    return write_submission(
        rank_blend(latest_df, model_names), scratch_folder(spark, "submission")
    )


RANK_BLEND_SQL = f"""
    WITH newest AS (SELECT * FROM new_workouts QUALIFY row_number() OVER (PARTITION BY id ORDER BY revision DESC) = 1),
    scorable AS (
        SELECT id, model_name, target
        FROM {sql.linear_scores("newest", "model_name IN ('logistic_clf', 'svm') AND model_version = 'v1'")}
        QUALIFY count(target) OVER (PARTITION BY id) = 2),
    ranked AS (
        SELECT id, count(*) OVER (PARTITION BY model_name) AS n, rank() OVER (PARTITION BY model_name ORDER BY target)
                   + (count(*) OVER (PARTITION BY model_name, target) - 1) / 2 AS rank
        FROM scorable)
    SELECT id, avg(rank / n) AS target FROM newest LEFT JOIN ranked USING (id) GROUP BY id"""


def backtest_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic ensemble's monthly accuracy, log loss and AUC on the labelled workouts."""
    models = saved_ensemble(spark, data_dir, "logistic_clf")
    scored_df = scoring.with_ensemble_score(
        read_table(spark, data_dir, "workouts"), models
    )
    with_month_df = scored_df.withColumn(
        "year_month",
        expr("coalesce(date_format(date(recorded_at), 'yyyy-MM'), 'unknown')"),
    )
    return evaluate(
        with_month_df,
        ["accuracy", "logloss", "auc"],
        "strained",
        score="target",
        by=["year_month"],
    )


MONTHLY_QUALITY_SQL = f"""
    WITH scored AS (
        SELECT coalesce(strftime(recorded_at, '%Y-%m'), 'unknown') AS year_month, strained AS y_true,
               target AS y_proba, {sql.HAS_VALID_SCORE} AS valid
        FROM {sql.ensemble_scores("workouts", "logistic_clf")})
    SELECT * FROM (
        SELECT year_month, count(*) FILTER (valid) AS n_valid, count(*) FILTER (NOT valid) AS n_rejected,
               avg(((y_proba > 0.5)::INT = y_true)::INT) FILTER (valid) AS accuracy,
               avg({sql.log_loss("y_true", "y_proba")}) FILTER (valid) AS logloss
        FROM scored GROUP BY ALL)
    LEFT JOIN {sql.auc("scored WHERE valid", "year_month")} USING (year_month)"""
