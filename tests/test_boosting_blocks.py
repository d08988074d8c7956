"""Tests for row block layout and row routing during tree growth in second-order boosting."""

import numpy as np
import pytest
from pytest import approx

from foldwise import get_learner
from foldwise.models import boosting, lockstep, trees
from foldwise.models.gang import BarrierCommunicator
from foldwise.models.passes import Batch
from foldwise.models.tallies import DistinctValues
from tests.builders import FEATURES, make_labelled_rows


@pytest.mark.parametrize(
    ("name", "target"), [("newtonboost_reg", "z"), ("newtonboost_clf", "y")]
)
def test_large_single_model_blocks_produce_same_trees_as_shared_blocks(
    tmp_path, monkeypatch, name, target
):
    pdf = make_labelled_rows(60_000, missing=0.1)
    learner = get_learner(name, n_bins=16)
    distinct_values = DistinctValues([()] * 3)
    batch = Batch(
        pdf.id.to_numpy(),
        pdf.kfold.to_numpy(),
        pdf[target].to_numpy(float),
        pdf[FEATURES].to_numpy().T,
    )
    initial_models = dict.fromkeys(
        range(3), (0.0, trees.Router(trees.create_leaves([]), 3))
    )
    bin_edges = dict.fromkeys(
        initial_models, np.tile([-np.inf, *np.arange(14) / 4, np.inf], (3, 1))
    )

    def grow_trees():
        rows = lockstep._BarrierRows(
            learner._load(initial_models, bin_edges, distinct_values, batch),
            BarrierCommunicator(str(tmp_path), 0, 1),
        )
        return [set(block.model) for block, _ in rows.blocks], np.concatenate(
            learner._grow(range(2), 3, distinct_values, rows)
        )

    models_per_block, nodes = grow_trees()
    assert models_per_block == [{0}, {1}, {2}]
    monkeypatch.setattr(boosting, "BINNED_PAIRS", 500)
    models_per_block, expected = grow_trees()
    structure_fields = ["tree_no", "node_no", "feature", "threshold", "missing_left"]
    assert (
        models_per_block[0] == {0, 1, 2}
        and nodes[structure_fields].tolist() == expected[structure_fields].tolist()
    )
    assert nodes["value"] == approx(expected["value"], rel=1e-9)
