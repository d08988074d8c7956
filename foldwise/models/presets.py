"""Registry of named model presets."""

from __future__ import annotations

from dataclasses import replace

from foldwise.models.base import Learner
from foldwise.models.boosting import Boosting
from foldwise.models.forests import ExtraTrees, RandomForest
from foldwise.models.linear import LinearClassifier
from foldwise.models.naive_bayes import GaussianNaiveBayes

_GRADIENT_BOOST_PARAMS = {"n_trees": 200, "max_depth": 3, "learning_rate": 0.1}
_NEWTON_BOOST_PARAMS = {
    "n_trees": 1000,
    "max_depth": 6,
    "second_order": True,
    "leaf_penalty": 1.0,
    "n_bins": 64,
    "trees_per_draft": 250,
}

PRESETS: dict[str, Learner] = {
    "randomforest_clf": RandomForest(is_classifier=True, n_trees=150),
    "extratrees_clf": ExtraTrees(is_classifier=True, n_trees=200),
    "gradientboost_clf": Boosting(is_classifier=True, **_GRADIENT_BOOST_PARAMS),
    "newtonboost_clf": Boosting(
        is_classifier=True, learning_rate=0.3, **_NEWTON_BOOST_PARAMS
    ),
    "svm": LinearClassifier(loss="squared_hinge"),
    "logistic_clf": LinearClassifier(loss="logistic"),
    "nb_clf": GaussianNaiveBayes(),
    "randomforest_reg": RandomForest(is_classifier=False, n_trees=150),
    "extratrees_reg": ExtraTrees(is_classifier=False, n_trees=200),
    "gradientboost_reg": Boosting(is_classifier=False, **_GRADIENT_BOOST_PARAMS),
    "newtonboost_reg": Boosting(
        is_classifier=False, learning_rate=0.001, **_NEWTON_BOOST_PARAMS
    ),
}
CLASSIFIERS = tuple(name for name, learner in PRESETS.items() if learner.is_classifier)
REGRESSORS = tuple(
    name for name, learner in PRESETS.items() if not learner.is_classifier
)


def get_learner(name: str, **overrides) -> Learner:
    """Return the preset with this exact name, with ``overrides`` applied to its settings."""
    if name not in PRESETS:
        raise ValueError(f"unknown model {name!r}; choose from {', '.join(PRESETS)}")
    if unknown_settings := [
        setting for setting in overrides if setting not in vars(PRESETS[name])
    ]:
        raise ValueError(f"{name} has no setting {unknown_settings[0]!r}")
    return replace(PRESETS[name], **overrides) if overrides else PRESETS[name]


def register(name: str, learner: Learner) -> None:
    """Register a custom learner so that any job can refer to it by name."""
    if name in PRESETS:
        raise ValueError(f"a model named {name!r} already exists")
    PRESETS[name] = learner
