"""Assign cross-validation folds to workouts and report on existing fold assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators import folds
from foldwise.operators.validity import fold_leakage
from foldwise.plans.folding import fold_table
from foldwise.queries import sql_parts as sql
from foldwise.queries.datasets import N_FOLDS, WORKOUT_FEATURES
from foldwise.runtime import scratch_folder
from foldwise.sources.tables import read_table, write_table


def _stratified_sql(target: str) -> str:
    return f"""SELECT id, {target}, coalesce(kfold, -1) AS kfold
               FROM workouts LEFT JOIN {sql.stratified_folds("workouts", target)} USING (id)"""


def fold_regression_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the workouts with five contiguous folds, the default strategy for a floating-point target."""
    workouts = read_table(spark, data_dir, "workouts")
    return fold_table(
        workouts, "calories", N_FOLDS, scratch_folder(spark, "folded")
    ).select("id", "kfold")


CONTIGUOUS_FOLDS_SQL = (
    "SELECT id, (ntile(5) OVER (ORDER BY id) - 1)::INT AS kfold FROM workouts"
)


def fold_classification_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the workouts with five folds stratified by ``strained``."""
    workouts = read_table(spark, data_dir, "workouts")
    folds_df = fold_table(
        workouts, "strained", N_FOLDS, scratch_folder(spark, "folded")
    )
    return folds_df.select("id", "strained", "kfold")


FOLDS_BY_STRAIN_SQL = _stratified_sql("strained")


def stratified_folds_text_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five folds stratified by activity, warning about activities too rare to appear in every fold."""
    workouts = read_table(spark, data_dir, "workouts").select("id", "activity")
    return folds.assign_folds(workouts, "activity", N_FOLDS)


FOLDS_BY_ACTIVITY_SQL = _stratified_sql("activity")


def stratified_folds_many_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five folds stratified by member, a skewed key ranging from one-off visitors to the guest account."""
    workouts = read_table(spark, data_dir, "workouts").select("id", "member_id")
    return folds.assign_folds(workouts, "member_id", N_FOLDS)


FOLDS_BY_MEMBER_SQL = _stratified_sql("member_id")


def refold_with_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign the lab workouts to ten contiguous folds, since ``climb`` is integer-typed but not categorical."""
    lab_workouts = read_table(spark, data_dir, "lab_workouts").selectExpr(
        "*", "kfold AS old_kfold"
    )
    return folds.assign_folds(lab_workouts, "climb", 10, strategy="contiguous").select(
        "id", "old_kfold", "kfold"
    )


REFOLDED_SQL = "SELECT id, kfold AS old_kfold, (ntile(10) OVER (ORDER BY id) - 1)::INT AS kfold FROM lab_workouts"


def shuffled_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five equal-sized folds in a seeded random order, since both targets drift as the id increases."""
    return folds.shuffled_folds(
        read_table(spark, data_dir, "workouts").select("id"), N_FOLDS, seed=42
    )


def approx_contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five folds by id range in a single pass, with sizes accurate to 0.1% of the total row count."""
    return folds.approximate_folds(
        read_table(spark, data_dir, "workouts").select("id"), N_FOLDS
    )


def grouped_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five folds grouped by member, to measure how well a model generalizes to unseen members."""
    return folds.grouped_folds(
        read_table(spark, data_dir, "workouts").select("id", "member_id"),
        "member_id",
        N_FOLDS,
    )


GROUPED_MEMBER_FOLDS_SQL = """
    SELECT id, member_id, coalesce(kfold, -1)::INT AS kfold FROM workouts LEFT JOIN (
        SELECT member_id, (2 * sum(count(*)) OVER (ORDER BY md5('42:' || member_id)) - count(*)) * 5
                          // (2 * sum(count(*)) OVER ()) AS kfold
        FROM workouts WHERE member_id IS NOT NULL GROUP BY member_id) USING (member_id)"""


def fold_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fold 0's training, validation and dropped rows to separate partitions, and return each row's split."""
    split_df = read_table(spark, data_dir, "lab_workouts").withColumn(
        "side", folds.fold_role(0, N_FOLDS)
    )
    return write_table(split_df, scratch_folder(spark, "split"), ["side"]).select(
        "id", "kfold", "side"
    )


FOLD_ROLES_SQL = """
    SELECT id, kfold,
           CASE WHEN kfold = 0 THEN 'valid' WHEN kfold IN (1, 2, 3, 4) THEN 'train' ELSE 'dropped' END AS side
    FROM lab_workouts"""


def fold_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the training folds for each held-out fold, with the training and validation row counts."""
    return folds.fold_sizes(read_table(spark, data_dir, "lab_workouts"), N_FOLDS)


FOLD_SIZES_SQL = f"""
    SELECT fold, list_filter([0, 1, 2, 3, 4], lambda other: other != fold) AS train_folds,
           (SELECT count(*) FROM lab_workouts WHERE kfold BETWEEN 0 AND 4 AND kfold != fold) AS n_train,
           (SELECT count(*) FROM lab_workouts WHERE kfold = fold) AS n_valid,
           (SELECT count(*) FROM lab_workouts WHERE (kfold BETWEEN 0 AND 4) IS NOT true) AS n_dropped
    FROM {sql.FOLDS}"""


def fold_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row count, ``strained`` rate and calorie distribution across the lab workout folds."""
    return folds.fold_balance(
        read_table(spark, data_dir, "lab_workouts"), N_FOLDS, "strained", "calories"
    )


FOLD_BALANCE_SQL = f"""
    WITH counted AS (
        SELECT kfold, CASE WHEN strained IN (0, 1) THEN strained END AS label, {sql.finite("calories")} AS calories
        FROM lab_workouts WHERE kfold BETWEEN 0 AND 4)
    SELECT fold AS kfold, count(kfold) AS n_rows,
           {sql.safe_divide("count(kfold)", "(SELECT count(*) FROM counted)")} AS row_share,
           count(label) AS n_labelled, avg(label) AS positive_share,
           {sql.safe_divide("avg(label)", "(SELECT avg(label) FROM counted)")} AS positive_ratio,
           avg(calories) AS mean_calories, stddev_pop(calories) AS std_calories
    FROM {sql.FOLDS} LEFT JOIN counted ON kfold = fold GROUP BY fold"""


def fold_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lab workouts in each fold whose features exactly duplicate a row in that fold's training set."""
    return fold_leakage(
        read_table(spark, data_dir, "lab_workouts"), WORKOUT_FEATURES, N_FOLDS
    )


LEAKED_ROWS_SQL = f"""
    SELECT kfold, count(*) AS n_rows, count(*) FILTER (n_folds > 1) AS n_leaked, n_leaked / n_rows AS leaked_share
    FROM (SELECT kfold, count(DISTINCT kfold) OVER twins AS n_folds FROM lab_workouts WHERE kfold BETWEEN 0 AND 4
          WINDOW twins AS (PARTITION BY {", ".join(map(sql.finite, WORKOUT_FEATURES))}))
    GROUP BY kfold"""
