import numpy as np
import pytest
from pytest import approx

from foldwise import get_learner
from foldwise.models import linear
from foldwise.models.passes import (
    Batch,
    PassRunner,
    repartition_training_rows,
    pack_batches,
)
from tests import brute_force
from tests.builders import CLASSIFICATION_PROBLEM, make_labelled_rows, to_spark


@pytest.mark.parametrize("n_classes", [1, 12])
def test_joint_accumulation_computes_per_class_loss_and_derivatives(n_classes):
    rng = np.random.default_rng(0)
    keys = np.arange(20_000)
    batch = Batch(keys, keys, keys % 12, rng.normal(size=(3, len(keys))))
    weights = rng.normal(size=(n_classes, 4))
    sums = np.zeros((n_classes, 6, 4))
    for chunk in batch.pieces(len(keys) // 2):
        linear._accumulate_loss_terms(
            sums, "logistic", weights, np.arange(n_classes), chunk
        )
    x = np.vstack([batch.x, np.ones(len(keys))])
    for positive_class, (class_weights, class_sums) in enumerate(zip(weights, sums)):
        p = brute_force.sigmoid(class_weights @ x)
        y = batch.label == positive_class
        assert class_sums[:5] == approx(
            np.vstack([x * p * (1 - p) @ x.T, x @ (p - y)]), rel=1e-9
        )
        assert class_sums[5, 0] == approx(
            -np.log(np.where(y, p, 1 - p)).sum(), rel=1e-9
        )


def test_packing_caches_one_row_per_task_and_preserves_batches(spark):
    def collect_batches(runner):
        return runner.shuffle(
            lambda batches: (
                (0, [array.tobytes() for array in batch]) for batch in batches
            ),
            reduce_to_list,
            1,
        )

    def reduce_to_list(_, values):
        return list(values)

    training_set = CLASSIFICATION_PROBLEM.training_set(
        to_spark(spark, make_labelled_rows(missing=0.1)), get_learner("newtonboost_clf")
    )
    with PassRunner(
        *repartition_training_rows(training_set, [0])
    ) as unpacked_runner, PassRunner(
        *pack_batches(*repartition_training_rows(training_set, [0]))
    ) as packed_runner:
        assert (
            collect_batches(packed_runner) == collect_batches(unpacked_runner)
            and packed_runner.rows.count() == packed_runner.n_tasks
        )


def test_base_rate_initialisation_converges_faster_to_same_weights_for_rare_class():
    keys = np.arange(20_000)
    batch = Batch(
        keys, keys, keys < 10, np.random.default_rng(0).normal(size=(2, len(keys)))
    )

    def solve(use_base_rate):
        solver = linear._NewtonSearch(0, 1.0, 3)
        n_passes = 0
        while not solver.done:
            sums = np.zeros((1, 5, 3))
            linear._accumulate_loss_terms(
                sums, "logistic", solver.trial[None], np.ones(1), batch
            )
            if n_passes or not (use_base_rate and solver.start_at_base_rate(sums[0])):
                solver.advance(sums[0], 1e-13)
            n_passes += 1
        return solver.trial, n_passes

    (weights, n_passes), (expected, n_passes_from_zero) = solve(True), solve(False)
    assert weights == approx(expected, abs=1e-9) and n_passes < n_passes_from_zero
