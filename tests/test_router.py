import numpy as np

from foldwise.models import trees


def test_large_batch_fast_path_matches_small_batch_routing(monkeypatch):
    rng = np.random.default_rng(0)
    nodes = trees.create_leaves(np.arange(30))
    for depth in range(5):
        split_indices = np.flatnonzero(
            (nodes["depth"] == depth) & (rng.random(len(nodes)) < 0.7)
        )
        nodes = trees.split_leaves(
            nodes,
            split_indices,
            rng.integers(0, 3, len(split_indices)),
            rng.integers(0, 9, len(split_indices)),
        )
    nodes["missing_left"] = rng.random(len(nodes)) < 0.5
    x = np.where(rng.random((3, 5_000)) < 0.1, np.nan, rng.integers(0, 10, (3, 5_000)))
    router, step_counts = trees.Router(nodes, 3), []
    expected = np.hstack(
        [
            list(router.leaves(trees.to_routing_matrix(batch)))
            for batch in np.split(x, 10, axis=1)
        ]
    )
    original_descend = router.descend
    monkeypatch.setattr(
        router,
        "descend",
        lambda *args: step_counts.append(args[-1]) or original_descend(*args),
    )
    assert (
        np.array(list(router.leaves(trees.to_routing_matrix(x)))) == expected
    ).all() and max(step_counts) == 2
    assert (
        np.array(list(router.leaves(trees.to_routing_matrix(x), slice(7, 9))))
        == expected[7:9]
    ).all()
