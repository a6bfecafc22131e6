import numpy as np
import pandas as pd
import pytest

from lodgewise.ml import clustering as C


def naive_ward(x, k):
    """Brute force: merge the pair with the least rise in within-cluster sum of squares."""
    clusters = [[i] for i in range(len(x))]
    while len(clusters) > k:
        best = None
        for i in range(len(clusters)):
            for j in range(i + 1, len(clusters)):
                a, b = x[clusters[i]], x[clusters[j]]
                cost = len(a) * len(b) / (len(a) + len(b)) * ((a.mean(0) - b.mean(0)) ** 2).sum()
                if best is None or cost < best[0]:
                    best = (cost, i, j)
        _, i, j = best
        clusters[i] = clusters[i] + clusters[j]
        del clusters[j]
    return sorted(sorted(c) for c in clusters)


def partition(lab):
    return sorted(sorted(np.flatnonzero(lab == c).tolist()) for c in np.unique(lab))


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_ward_chain_matches_brute_force(seed):
    x = np.random.default_rng(seed).normal(size=(40, 4))
    lab = C.ward_cut(len(x), C.ward_merges(x), 3)
    assert partition(lab) == naive_ward(x, 3)


def test_ward_on_real_group_matches_brute_force(spark, tiny):
    pts = C.clustering_points(spark, tiny).toPandas()
    sizes = pts.groupby("community_skey").size()
    key = sizes[sizes >= 5].sort_values().index[0]
    g = pts[pts.community_skey == key].sort_values(["floorplan_skey", "week_begin"])
    x = g[C.Z_FEATURES].to_numpy()[:60]
    lab = C.ward_cut(len(x), C.ward_merges(x), 3)
    assert partition(lab) == naive_ward(x, 3)


def test_ward_job_partitions(spark, tiny):
    got = C.community_ward_clustering(spark, tiny).toPandas()
    pts = C.clustering_points(spark, tiny).toPandas()
    assert len(got) == len(pts)
    m = got.merge(pts, on=["floorplan_skey", "week_begin", "community_skey"])
    for _, g in m.groupby("community_skey"):
        assert g.cluster.nunique() == min(3, len(g))
        x, lab = g[C.Z_FEATURES].to_numpy(), g.cluster.to_numpy()
        assert np.isclose(g.wcss_3.iloc[0], C.wcss(x, lab))


def test_elbow_rule():
    assert C.elbow_k([100, 40, 30, 25, 22]) == 2
    assert C.elbow_k([100, 90, 50, 45, 44]) == 3
    assert C.elbow_k([10, 9, 8, 7]) == 3
    assert C.elbow_k([5.0]) == 1
    assert C.elbow_k([4.0, 0.0]) == 2


def test_starts_that_move_together_end_where_each_ends_alone():
    rng = np.random.default_rng(4)
    x = np.cumsum(rng.normal(size=(90, 4)), axis=0)
    x[::9] = x[0]
    for k in (1, 3, 7):
        starts = x[np.array([rng.choice(len(x), k, replace=False) for _ in range(12)])]
        starts[0, -1] = 1e6  # far from every point, so its cluster is empty at first
        alone = min((C._lloyd(x, s) for s in starts), key=lambda t: t[2])
        lab, centres, inertia = C._lloyd_all(x, starts)
        assert np.isclose(inertia, alone[2]) and (lab == alone[0]).all() and np.allclose(centres, alone[1])


@pytest.fixture(scope="module")
def kmeans_out(spark, sf):
    pts = C.clustering_points(spark, sf).toPandas()
    assigned = C.floorplan_kmeans(spark, sf).toPandas()
    elbow = C.kmeans_elbow(spark, sf).toPandas()
    return pts, assigned, elbow


def test_kmeans_points_nearest_own_mean(kmeans_out):
    pts, assigned, elbow = kmeans_out
    m = pts.merge(assigned, on=["floorplan_skey", "week_begin", "community_skey"])
    assert len(m) == len(pts)
    for key, g in m.groupby(C.GROUP):
        x, lab = g[C.Z_FEATURES].to_numpy(), g.cluster.to_numpy()
        k = g.k.iloc[0]
        assert sorted(np.unique(lab)) == list(range(k))
        means = np.array([x[lab == c].mean(0) for c in range(k)])
        d = ((x[:, None] - means[None]) ** 2).sum(2)
        assert (d[np.arange(len(x)), lab] <= d.min(1) + 1e-6).all()
        e = elbow[(elbow.community_skey == key[0]) & (elbow.bedroom_cnt == key[1]) & (elbow.bathroom_cnt == key[2])]
        assert k == C.elbow_k(e.sort_values("k").inertia.tolist())


def test_elbow_inertia_quality(kmeans_out):
    pts, _, elbow = kmeans_out
    groups = list(pts.groupby(C.GROUP))[:4]
    for key, g in groups:
        x = g[C.Z_FEATURES].to_numpy()
        e = elbow[(elbow.community_skey == key[0]) & (elbow.bedroom_cnt == key[1])
                  & (elbow.bathroom_cnt == key[2])].sort_values("k")
        assert np.isclose(e.inertia.iloc[0], ((x - x.mean(0)) ** 2).sum())
        assert (np.diff(e.inertia.to_numpy()) <= 1e-9).all()
        rng = np.random.default_rng(99)
        for k, inertia in zip(e.k, e.inertia):
            best = min(C._lloyd(x, x[rng.choice(len(x), k, replace=False)])[2] for _ in range(30))
            assert inertia <= 1.05 * best + 1e-9


def test_cluster_profile_against_pandas(spark, sf, kmeans_out):
    pts, assigned, _ = kmeans_out
    got = C.cluster_profile_frame(spark.createDataFrame(assigned), C.clustering_points(spark, sf)).toPandas()
    m = pts.merge(assigned, on=["floorplan_skey", "week_begin", "community_skey"])
    for (comm, cl), g in m.groupby(["community_skey", "cluster"]):
        row = got[(got.community_skey == comm) & (got.cluster == cl)].iloc[0]
        assert row.n == len(g)
        allm = m[m.community_skey == comm]
        words = []
        for c, name in C.PROFILE_NAMES.items():
            assert np.isclose(row[c], g[c].mean())
            words.append(("higher" if g[c].mean() > allm[c].mean() else "lower") + f" than average {name}")
        assert row.description == "; ".join(words)


def test_overlap_check(spark, kmeans_out):
    _, assigned, _ = kmeans_out
    assert C.cluster_overlap_frame(spark.createDataFrame(assigned)).count() == 0
    # Made-up assignment in which two communities share a global id.
    bad = spark.createDataFrame([("g1", 1), ("g1", 2), ("g2", 1), ("g2", 1)], "cluster_id string, community_skey bigint")
    assert [(r.cluster_id, r.communities) for r in C.cluster_overlap_frame(bad).collect()] == [("g1", 2)]
