"""Reports without reference SQL against independent calculations on the real tables."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlens.plans import queries
from cohortlens.schemas import FEATURES
from tests.conftest import scale_dir


@pytest.fixture(scope="module")
def small() -> str:
    return scale_dir("sf0.01")


def test_script_run_scores_its_own_segments(spark, small):
    scored = queries.segment_and_score(spark, small).toPandas()
    assert scored["customer_id"].is_unique and set(scored["cluster"]) <= {0, 1, 2, 3}
    by_decile = scored.groupby("decile")["propensity_score"].agg(["min", "max"])
    assert (by_decile["max"].to_numpy()[:-1] <= by_decile["min"].to_numpy()[1:]).all()


def brute_dbscan(x: np.ndarray, ids: np.ndarray, eps: float, least: int) -> tuple[dict, set]:
    """The smallest core id of each core point's cluster, and the noise ids."""
    near = []
    norms = (x * x).sum(axis=1)
    for a in range(0, len(x), 1000):
        d2 = norms[a : a + 1000, None] + norms[None] - 2 * x[a : a + 1000] @ x.T
        near += [np.flatnonzero(row <= eps * eps) for row in d2]
    core = np.array([len(n) >= least for n in near])
    root = np.full(len(x), -1)
    for i in np.argsort(ids):
        if core[i] and root[i] < 0:
            queue = [i]
            root[i] = i
            while queue:
                for j in near[queue.pop()]:
                    if core[j] and root[j] < 0:
                        root[j] = i
                        queue.append(j)
    noise = {int(ids[i]) for i in range(len(x)) if not core[i] and not core[near[i]].any()}
    return {int(ids[i]): int(ids[root[i]]) for i in np.flatnonzero(core)}, noise


def test_density_segments_equal_brute_force(spark):
    folder = scale_dir("sf0.1")
    z = queries._z_complete(spark, folder).toPandas()
    cores, noise = brute_dbscan(z[FEATURES].to_numpy(dtype=float), z["customer_id"].to_numpy(), 0.8, 50)
    got = queries.dbscan_segments(spark, folder).toPandas().set_index("customer_id")["cluster"]
    assert {i for i, c in got.items() if c == -1} == noise
    pairs = {(root, got[i]) for i, root in cores.items()}
    assert len(pairs) == len({r for r, _ in pairs}) == len({c for _, c in pairs}) > 1
    census = queries.dbscan_census(spark, folder).first()
    assert (census.n_clusters, census.n_noise) == (len(pairs), len(noise))
