"""Dataset definitions for the predefined jobs: features, targets, schemas and the upload format."""

from __future__ import annotations

from pyspark.sql import SparkSession

from foldwise.models.base import Model
from foldwise.plans.training import Problem
from foldwise.runtime import scratch_folder
from foldwise.sources.model_store import ModelStore, load_ensemble
from foldwise.sources.tables import read_table

N_FOLDS = 5
WORKOUT_FEATURES = (
    "age",
    "height",
    "weight",
    "duration",
    "heart_rate",
    "body_temp",
    "climb",
    "outdoor",
)
ROUTINE_TESTS = tuple(f"m{number:02d}" for number in range(1, 33))
OPTIONAL_TESTS = tuple(f"m{number:02d}" for number in range(33, 41))

STRAIN = Problem("strained", N_FOLDS, exclude=("sex", "calories"), classes=(0, 1))
CALORIES = Problem("calories", N_FOLDS, exclude=("sex", "strained"))
REFERRAL = Problem("outcome", N_FOLDS, exclude=("sex",), classes=("clear", "refer"))
# The optional test results are mostly missing, so only models that handle missing values natively can use them.
ROUTINE_REFERRAL = REFERRAL.excluding(*OPTIONAL_TESTS)
# Columns present in ``workouts`` but not in ``lab_workouts``.
WORKOUT_DETAILS = ("member_id", "recorded_at", "activity", "note")

UPLOAD_LAYOUT = (
    {"id": "bigint", "Sex": "string"}
    | dict.fromkeys(WORKOUT_FEATURES, "double")
    | {"outdoor": "boolean"}
)

_LOG_COLUMNS = """id bigint, model_name string, model_version string, kfold int, member_id bigint, sex string,
    scored_at timestamp_ntz"""
STREAM_SCHEMAS = {
    "workouts": """id bigint, member_id bigint, sex string, recorded_at timestamp_ntz, age int, height double,
        weight double, duration double, heart_rate double, body_temp double, climb int, outdoor boolean,
        calories double, strained int, activity string, note string""",
    "new_workouts": """id bigint, revision int, sent_at timestamp_ntz, member_id bigint, sex string,
        duration double, heart_rate double, body_temp double, outdoor boolean, climb int, weight double,
        height double, age int""",
    "class_predictions": f"{_LOG_COLUMNS}, y_true int, y_pred int, y_proba double",
    "value_predictions": f"{_LOG_COLUMNS}, y_true double, y_pred double",
}


def saved_ensemble(
    spark: SparkSession, data_dir: str, model_name: str, version: str = "v1"
) -> list[Model]:
    """Load the five fold models for a model version from the ``saved_models`` table."""
    return load_ensemble(
        read_table(spark, data_dir, "saved_models"), model_name, version, N_FOLDS
    )


def create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, scratch_folder(spark, "models"))
