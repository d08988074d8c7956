"""Cross-validated model training on large tables with Apache Spark."""

from foldwise.functions.metrics import Metric
from foldwise.models.presets import get_learner, register
from foldwise.operators.evaluation import evaluate
from foldwise.operators.folds import assign_folds, split_fold
from foldwise.operators.scoring import submission
from foldwise.plans.training import Problem, cross_validate, train_fold, train_folds
from foldwise.sources.model_store import ModelStore

__all__ = [
    "Metric",
    "ModelStore",
    "Problem",
    "assign_folds",
    "cross_validate",
    "evaluate",
    "get_learner",
    "register",
    "split_fold",
    "submission",
    "train_fold",
    "train_folds",
]
