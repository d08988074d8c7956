"""Queries that train and compare model presets on the lab workouts and screenings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.numeric import all_finite_sql
from foldwise.models.naive_bayes import STATISTICS_SCHEMA
from foldwise.models.presets import CLASSIFIERS, REGRESSORS, get_learner
from foldwise.plans import studies
from foldwise.plans.end_to_end import Outcome, fold_prepare_predict, fold_train_predict
from foldwise.plans.multiclass import fold_train_classify
from foldwise.plans.training import Problem, cross_validate
from foldwise.queries import sql_parts as sql
from foldwise.queries.datasets import (
    CALORIES,
    N_FOLDS,
    REFERRAL,
    ROUTINE_REFERRAL,
    ROUTINE_TESTS,
    STRAIN,
    WORKOUT_DETAILS,
    WORKOUT_FEATURES,
    create_model_store,
)
from foldwise.runtime import scratch_folder, create_small_dataframe
from foldwise.sources.tables import read_table, repartition_to_cores, write_table


def _read_lab_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lab_workouts")


def _hold_out_first_fold(df: DataFrame, problem: Problem, model_name: str) -> DataFrame:
    """Train a preset on folds 1 to 4, save the model and score fold 0."""
    run = cross_validate(
        df, problem, model_name, create_model_store(df.sparkSession), folds=[0]
    )
    scores_df = run.held_out_scores().drop("kfold")
    return (
        scores_df
        if run.learner.is_classifier
        else scores_df.withColumnRenamed("score", "prediction")
    )


def random_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict strain probability for fold 0 using 150 bootstrapped trees with Gini splits."""
    return _hold_out_first_fold(
        _read_lab_workouts(spark, data_dir), STRAIN, "randomforest_clf"
    )


def extra_trees_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict strain probability for fold 0 using 200 trees with random split thresholds."""
    return _hold_out_first_fold(
        _read_lab_workouts(spark, data_dir), STRAIN, "extratrees_clf"
    )


def gradient_boost_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict strain probability for fold 0 using 200 gradient-boosted trees of depth 3."""
    return _hold_out_first_fold(
        _read_lab_workouts(spark, data_dir), STRAIN, "gradientboost_clf"
    )


def newton_boost_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict referral probability for screenings in fold 0 using 1,000 boosted trees that handle missing values."""
    return _hold_out_first_fold(
        read_table(spark, data_dir, "screenings"), REFERRAL, "newtonboost_clf"
    )


def random_forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict calories for fold 0 using 150 bootstrapped trees with squared-error splits."""
    return _hold_out_first_fold(
        _read_lab_workouts(spark, data_dir), CALORIES, "randomforest_reg"
    )


def extra_trees_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict calories for fold 0 using 200 trees with random split thresholds."""
    return _hold_out_first_fold(
        _read_lab_workouts(spark, data_dir), CALORIES, "extratrees_reg"
    )


def gradient_boost_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict calories for fold 0 using 200 gradient-boosted trees of depth 3."""
    return _hold_out_first_fold(
        _read_lab_workouts(spark, data_dir), CALORIES, "gradientboost_reg"
    )


def newton_boost_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict calories for fold 0 using 1,000 trees; the very low learning rate shrinks results towards the mean."""
    return _hold_out_first_fold(
        _read_lab_workouts(spark, data_dir), CALORIES, "newtonboost_reg"
    )


def full_depth_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the four forest presets on folds 1 to 4 with no depth limit and score the same rows across all folds."""
    valid_df = _read_lab_workouts(spark, data_dir).filter(
        f"strained IN (0, 1) AND {all_finite_sql(['calories'])}"
    )
    problems = {
        "randomforest_clf": STRAIN,
        "randomforest_reg": CALORIES,
        "extratrees_clf": STRAIN,
        "extratrees_reg": CALORIES,
    }
    return studies.unlimited_forests(valid_df, problems, 0, create_model_store(spark))


def forest_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a strain random forest grown to pure leaves, and return all nodes with each leaf's rows."""
    nodes_df = studies.traced_forest(
        _read_lab_workouts(spark, data_dir),
        STRAIN,
        "randomforest_clf",
        "auc",
        0,
        create_model_store(spark),
    )
    return nodes_df.withColumnRenamed("value", "positive_share")


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances from the nodes of a calorie random forest trained with fold 0 held out."""
    run = cross_validate(
        _read_lab_workouts(spark, data_dir),
        CALORIES,
        "randomforest_reg",
        create_model_store(spark),
        folds=[0],
    )
    return run.models[0].feature_importance()


def forest_out_of_bag_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's out-of-bag strain probability for each training row."""
    run = cross_validate(
        _read_lab_workouts(spark, data_dir), STRAIN, "randomforest_clf", folds=[0]
    )
    return studies.out_of_bag_scores(run, 0)


def trim_boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validated strain log loss per boosting round and save the models truncated at the best round."""
    store = create_model_store(spark)
    run = cross_validate(
        _read_lab_workouts(spark, data_dir), STRAIN, "gradientboost_clf", store
    )
    return studies.trim_boosted_models(run, store, "trimmed")


def _fit_fold_weights(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    run = cross_validate(
        read_table(spark, data_dir, "screenings"),
        ROUTINE_REFERRAL,
        model_name,
        create_model_store(spark),
    )
    rows = [
        (fold, run.data.n_train(fold), model.objective, model.weights, model.bias)
        for fold, model in run.models.items()
    ]
    return create_small_dataframe(
        spark,
        rows,
        "fold int, n_train bigint, objective double, weights array<double>, bias double",
    )


def svm_fold_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear SVM weights for each fold of the screenings."""
    return _fit_fold_weights(spark, data_dir, "svm")


def logistic_fold_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression weights for each fold of the screenings."""
    return _fit_fold_weights(spark, data_dir, "logistic_clf")


def naive_bayes_fold_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive Bayes class priors, means and smoothed variances for each fold of the screenings."""
    learner = get_learner("nb_clf")
    training_set = ROUTINE_REFERRAL.training_set(
        read_table(spark, data_dir, "screenings"), learner
    )
    rows = [
        (fold, ROUTINE_REFERRAL.classes[label], *statistics)
        for fold, model in learner.fit(training_set, range(N_FOLDS)).items()
        for label, *statistics in model.statistics()
    ]
    return create_small_dataframe(
        spark, rows, f"fold int, outcome string, {STATISTICS_SCHEMA}"
    )


_SCREENINGS_BY_MODEL = f"""(
    SELECT *, fold AS model, outcome AS label FROM screenings JOIN {sql.FOLDS} ON kfold != fold
    WHERE kfold BETWEEN 0 AND 4 AND outcome IN ('clear', 'refer') AND {sql.complete(ROUTINE_TESTS)})"""
CLASS_STATISTICS_SQL = f"""
    SELECT * RENAME (model AS fold, label AS outcome) FROM {sql.naive_bayes_statistics(_SCREENINGS_BY_MODEL, ROUTINE_TESTS)}"""


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each lab workout's out-of-fold strain probability from logistic regression."""
    scores_df = cross_validate(
        _read_lab_workouts(spark, data_dir), STRAIN, "logistic_clf"
    ).held_out_scores()
    return write_table(scores_df, scratch_folder(spark, "out-of-fold"))


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate all classifier presets on the same folds, save them and rank them by mean AUC."""
    return studies.compare_classifiers(
        _read_lab_workouts(spark, data_dir),
        STRAIN,
        CLASSIFIERS,
        create_model_store(spark),
    )


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate all regressor presets on the same folds, save them and rank them by mean RMSE."""
    return studies.compare_regressors(
        _read_lab_workouts(spark, data_dir),
        CALORIES,
        REGRESSORS,
        create_model_store(spark),
    )


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and held-out error per boosting round, to help choose the number of trees."""
    curve_df = studies.boosting_curve(
        _read_lab_workouts(spark, data_dir), CALORIES, "gradientboost_reg", fold=0
    )
    return curve_df.withColumnRenamed("n_trees", "round_no")


def tune_logistic_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic preset's held-out log loss for C from 0.00001 to 10 and flag the best C."""
    return studies.tune_penalty(
        _read_lab_workouts(spark, data_dir), STRAIN, "logistic_clf", range(-5, 2)
    )


def feature_drop_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a feature ablation, computing the held-out AUC with each workout feature dropped in turn."""
    return studies.feature_drop_study(_read_lab_workouts(spark, data_dir), STRAIN)


_WORKOUTS_BY_VARIANT = f"""(
    SELECT *, {{dropped: dropped, fold: fold}} AS model, strained AS label
    FROM {sql.STRAIN_ROWS} JOIN {sql.FOLDS} ON kfold != fold,
         (SELECT unnest(['none'] || {sql.FEATURE_LIST}) AS dropped))"""
AUC_WITHOUT_FEATURE_SQL = f"""
    WITH scores AS (
        SELECT model.dropped AS dropped_feature, id, kfold, strained, {sql.NAIVE_BAYES_SCORE} AS score
        FROM {sql.STRAIN_ROWS} JOIN {sql.naive_bayes_statistics(_WORKOUTS_BY_VARIANT, kept="feature_name != dropped")}
        ON model.fold = kfold GROUP BY 1, 2, 3, 4),
    means AS (
        SELECT dropped_feature, avg(auc) AS mean_auc
        FROM {sql.auc("scores", "dropped_feature, kfold", "strained", "score")} GROUP BY ALL)
    SELECT *, {sql.safe_divide("mean_auc", "(SELECT mean_auc FROM means WHERE dropped_feature = 'none')")} AS auc_ratio
    FROM means"""


def _run_end_to_end(
    spark: SparkSession, data_dir: str, problem: Problem, model_name: str, metric: str
) -> Outcome:
    workouts_df, new_workouts_df = (
        read_table(spark, data_dir, name) for name in ("workouts", "new_workouts")
    )
    problem = problem.excluding(*WORKOUT_DETAILS)
    output_dir = scratch_folder(spark, "end-to-end")
    return fold_train_predict(
        workouts_df,
        repartition_to_cores(new_workouts_df),
        problem,
        model_name,
        metric,
        output_dir,
    )


def classification_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stratified folds, train and save five naive Bayes models, and create a strain probability submission."""
    return _run_end_to_end(spark, data_dir, STRAIN, "nb_clf", "auc").submission


STRAIN_SUBMISSION_SQL = f"""
    WITH usable AS (SELECT * FROM workouts WHERE strained IN (0, 1) AND {sql.complete()}),
    training AS (
        SELECT *, fold AS model, strained AS label
        FROM usable JOIN {sql.stratified_folds("usable", "strained")} USING (id) JOIN {sql.FOLDS} ON kfold != fold),
    scores AS (
        SELECT row_no, id, model, CASE WHEN bool_and({sql.complete()}) THEN {sql.NAIVE_BAYES_SCORE} END AS score
        FROM (SELECT *, row_number() OVER () AS row_no FROM new_workouts), {sql.naive_bayes_statistics("training")}
        GROUP BY row_no, id, model)
    SELECT id, avg(score) AS target FROM scores GROUP BY row_no, id"""


def engineered_features_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new workout's strain probability using engineered features.

    Trains and saves logistic regression models with missing-value imputation and target encoding of ``member_id``.
    """
    workouts_df, new_workouts_df = (
        read_table(spark, data_dir, name) for name in ("workouts", "new_workouts")
    )
    key_cols = ["id", "revision"]
    input_cols = ["member_id", *WORKOUT_FEATURES]
    labelled_df = workouts_df.select("id", *input_cols, "strained")
    unlabelled_df = new_workouts_df.select(*key_cols, *input_cols).distinct()
    problem = Problem(
        "strained", N_FOLDS, classes=STRAIN.classes, categories=["member_id"]
    )
    output_dir = scratch_folder(spark, "end-to-end")
    outcome = fold_prepare_predict(
        labelled_df, unlabelled_df, problem, "logistic_clf", "auc", output_dir, key_cols
    )
    return outcome.submission.withColumnRenamed("member_id_rate", "member_rate")


def multiclass_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratify by activity, train and save five one-vs-rest models, and predict each new workout's activity."""
    workouts_df, new_workouts_df = (
        read_table(spark, data_dir, name) for name in ("workouts", "new_workouts")
    )
    labelled_df = workouts_df.select("id", *WORKOUT_FEATURES, "activity")
    key_cols = ["id", "revision"]
    output_dir = scratch_folder(spark, "multiclass")
    unlabelled_df = new_workouts_df.select(*key_cols, *WORKOUT_FEATURES).dropDuplicates(
        key_cols
    )
    return fold_train_classify(
        labelled_df, unlabelled_df, Problem("activity", N_FOLDS), output_dir, key_cols
    )


def regression_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign folds, train and save five boosted models, and union the held-out and submission calorie predictions."""
    outcome = _run_end_to_end(spark, data_dir, CALORIES, "gradientboost_reg", "rmse")
    scores_df = outcome.run.held_out_scores()
    held_out_df = scores_df.selectExpr(
        "'held_out' AS origin", "id", "kfold", "label", "score AS target"
    )
    submission_df = outcome.submission.selectExpr(
        "'submission' AS origin", "id", "target"
    )
    return held_out_df.unionByName(submission_df, allowMissingColumns=True)
