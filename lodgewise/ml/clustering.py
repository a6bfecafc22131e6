"""Clustering of floorplan-weeks: k-means with the elbow rule and Ward
agglomeration, per community (and unit type), with profiles and checks.

Points are the four weekly z-scores of a floorplan (see ``weekly_normalised``).
Each group is clustered independently, so the groups are spread over tasks
with ``applyInPandas`` and each task runs a small numpy routine on one group.
A group holds the weeks of one community's floorplans, so its size is bounded
by (floorplans of a property) x (weeks in the history) -- a few thousand
points -- however large the input tables grow; the heavy lifting before it
(deduplication, weekly aggregation, z-scores) is all DataFrame work.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.operators.fitting import groups_to_fit
from lodgewise.plans.leasing import Z_NAMES, weekly_normalised
from lodgewise.sources.sinks import latest_version, write_table
from lodgewise.sources.tables import read_table

Z_FEATURES = list(Z_NAMES.values())
GROUP = ["community_skey", "bedroom_cnt", "bathroom_cnt"]
MAX_K = 9
RESTARTS = 30                # k-means++ starts per k; fewer left some groups 5-7 % above the best optimum at k = 8..9
DEFAULT_K = 3
SEED = 7


def clustering_points(spark: SparkSession, root: str) -> DataFrame:
    """Weekly z-scores per floorplan with its community and unit type."""
    fp = read_table(spark, root, "floorplans", ["floorplan_skey", "community_skey", "bedroom_cnt", "bathroom_cnt"])
    z = weekly_normalised(spark, root).select("floorplan_skey", "week_begin", *Z_FEATURES)
    return z.join(fp, "floorplan_skey").select(
        "floorplan_skey", "week_begin", "community_skey", F.col("bedroom_cnt").cast("int").alias("bedroom_cnt"),
        F.col("bathroom_cnt").cast("double").alias("bathroom_cnt"), *Z_FEATURES)


# --------------------------------------------------------------------------- k-means (numpy, one group)

def _assign(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    lab = d.argmin(axis=1)
    return lab, d[np.arange(len(x)), lab]


def _lloyd(x: np.ndarray, centres: np.ndarray, max_iter: int = 300) -> tuple[np.ndarray, np.ndarray, float]:
    """Lloyd iterations to a fixed point; an emptied cluster is re-seeded at the
    point farthest from its centre."""
    centres = centres.copy()
    lab = None
    for _ in range(max_iter):
        new, dist = _assign(x, centres)
        for c in range(len(centres)):
            if not (new == c).any():
                far = int(dist.argmax())
                centres[c] = x[far]
                new, dist = _assign(x, centres)
        if lab is not None and np.array_equal(new, lab):
            break
        lab = new
        centres = np.array([x[lab == c].mean(axis=0) for c in range(len(centres))])
    lab, dist = _assign(x, centres)
    return lab, centres, float(dist.sum())


def _excess(x1: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """|c|^2 - 2 x.c of every centre (k, starts, features) and point: the squared distance less the point's own |x|^2.

    ``x1`` holds the points with a column of ones, so this is one matrix product."""
    form = np.concatenate([-2 * centres, (centres * centres).sum(axis=2, keepdims=True)], axis=2)
    return (form.reshape(-1, x1.shape[1]) @ x1.T).reshape(*centres.shape[:2], len(x1))


def _nearest(x1: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Nearest centre of every point for many starts at once: (starts, points)."""
    d = _excess(x1, centres.transpose(1, 0, 2))
    best, lab = d[0], np.zeros(d[0].shape, dtype=np.int16)
    for c in range(1, len(d)):
        np.putmask(lab, d[c] < best, c)
        np.minimum(best, d[c], out=best)
    return lab


def _lloyd_all(x: np.ndarray, starts: np.ndarray, max_iter: int = 300) -> tuple[np.ndarray, np.ndarray, float]:
    """The best of ``_lloyd`` from every one of ``starts`` (starts, k, features), the first among equals.

    The starts move together, so an iteration costs a few array operations
    instead of a few per start; those that have settled drop out."""
    centres = starts.copy()
    k = centres.shape[1]
    x1 = np.column_stack([x, np.ones(len(x))])
    ids = np.arange(k, dtype=np.int16)[None, :, None]
    labels = np.full((len(centres), len(x)), -1, dtype=np.int16)
    live = np.arange(len(centres))
    for _ in range(max_iter):
        new = _nearest(x1, centres[live])
        moved = (new != labels[live]).any(axis=1)
        live, new = live[moved], new[moved]
        if not len(live):
            break
        sums = (new[:, None, :] == ids).astype(float) @ x1
        for i in np.flatnonzero((sums[:, :, -1] == 0).any(axis=1)):
            own = centres[live[i]]
            lab, dist = _assign(x, own)
            for c in range(k):
                if not (lab == c).any():
                    own[c] = x[int(dist.argmax())]
                    lab, dist = _assign(x, own)
            new[i] = lab
            sums[i] = (lab == ids[0]).astype(float) @ x1
        labels[live] = new
        centres[live] = sums[:, :, :-1] / sums[:, :, -1:]
    own = np.take_along_axis(centres, _nearest(x1, centres).astype(np.int64)[:, :, None], axis=1)
    inertia = ((x - own) ** 2).sum(axis=2).sum(axis=1)
    best = int(inertia.argmin())
    return _assign(x, centres[best])[0], centres[best], float(inertia[best])


def _plus_plus(x: np.ndarray, k: int, restarts: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ centres of ``restarts`` starts over the distinct points ``x``: (starts, k, features)."""
    draws = [(rng.integers(len(x)), rng.random(k - 1)) for _ in range(restarts)]
    picked = [np.array([first for first, _ in draws])]
    later = np.array([u for _, u in draws])
    x1, norm = np.column_stack([x, np.ones(len(x))]), (x * x).sum(axis=1)
    near = np.full((restarts, len(x)), np.inf)
    for j in range(k - 1):
        near = np.minimum(near, np.maximum(_excess(x1, x[picked[-1]][None])[0] + norm, 0))
        near[np.arange(restarts), picked[-1]] = 0
        share = np.cumsum(near, axis=1)
        picked.append((share <= later[:, j, None] * share[:, -1:]).sum(axis=1))
    return x[np.column_stack(picked)]


def kmeans_path(x: np.ndarray, max_k: int = MAX_K, restarts: int = RESTARTS,
                seed: int = SEED) -> list[tuple[int, float, np.ndarray]]:
    """Best k-means solution for k = 1..min(max_k, distinct points):
    (k, inertia, labels).  Each k keeps the best of k-means++ restarts and of
    the previous solution plus its farthest point, so inertia never rises
    with k."""
    distinct = np.unique(x, axis=0)
    top = min(max_k, len(distinct))
    rng = np.random.default_rng(seed)
    out = []
    prev_centres = None
    for k in range(1, top + 1):
        starts = _plus_plus(distinct, k, restarts, rng)
        if prev_centres is not None:
            _, d = _assign(x, prev_centres)
            starts = np.concatenate([starts, np.vstack([prev_centres, x[int(d.argmax())]])[None]])
        lab, centres, inertia = _lloyd_all(x, starts)
        if out and inertia > out[-1][1]:
            # Keep inertia monotone: the previous centres plus one point
            # can never be worse than the previous solution.
            lab, centres, inertia = _lloyd(x, np.vstack([prev_centres, x[int(_assign(x, prev_centres)[1].argmax())]]))
        out.append((k, inertia, lab))
        prev_centres = centres
    return out


def elbow_k(inertia: list[float], default: int = DEFAULT_K) -> int:
    """First k with (I[k-1] - I[k]) / (I[k] - I[k+1]) > 1 (I indexed by k);
    ``default`` when none, capped at the largest k available."""
    by_k = {i + 1: v for i, v in enumerate(inertia)}
    for k in range(2, len(inertia)):
        num, den = by_k[k - 1] - by_k[k], by_k[k] - by_k[k + 1]
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.float64(num) / np.float64(den)
        if ratio > 1:
            return k
    return min(default, len(inertia))


def _in_key_order(pdf: pd.DataFrame) -> pd.DataFrame:
    """A group's rows in (floorplan, week) order: the seeded starts and the tie
    breaks then do not depend on the order the shuffle delivered the rows in."""
    return pdf.sort_values(["floorplan_skey", "week_begin"], kind="stable").reset_index(drop=True)


def _kmeans_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = _in_key_order(pdf)
    x = pdf[Z_FEATURES].to_numpy(dtype=float)
    path = kmeans_path(x)
    k = elbow_k([v for _, v, _ in path])
    lab = path[k - 1][2]
    return pd.DataFrame({"floorplan_skey": pdf.floorplan_skey.to_numpy(), "week_begin": pdf.week_begin.to_numpy(),
                         "community_skey": pdf.community_skey.to_numpy(), "bedroom_cnt": pdf.bedroom_cnt.to_numpy(),
                         "bathroom_cnt": pdf.bathroom_cnt.to_numpy(), "cluster": lab.astype("int32"),
                         "k": np.full(len(pdf), k, dtype="int32"), "inertia": [[float(v) for _, v, _ in path]] * len(pdf)})


FITS = "floorplan_cluster_fits"
ASSIGNED = ["floorplan_skey", "week_begin", "community_skey", "cluster", "k"]


def floorplan_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """k-means cluster of every floorplan-week within its community and unit
    type, k by the elbow rule; written as the cluster assignments table."""
    pts = clustering_points(spark, root)
    out = groups_to_fit(pts, *GROUP).applyInPandas(
        _kmeans_group, "floorplan_skey bigint, week_begin date, community_skey bigint, bedroom_cnt int, bathroom_cnt double, "
                       "cluster int, k int, inertia array<double>")
    return write_table(out, FITS, root).select(ASSIGNED)


def latest_fits(spark: SparkSession, root: str) -> DataFrame:
    """The clusters written last, with each group's inertia for every k; fitted now if there are none."""
    try:
        return spark.read.parquet(latest_version(spark, FITS, root))
    except FileNotFoundError:
        floorplan_kmeans(spark, root)
        return spark.read.parquet(latest_version(spark, FITS, root))


def kmeans_elbow(spark: SparkSession, root: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1..9 per community and unit type."""
    groups = latest_fits(spark, root).groupBy(*GROUP).agg(F.first("inertia").alias("inertia"))
    return groups.select(*GROUP, F.posexplode("inertia").alias("k", "inertia")).withColumn("k", F.col("k") + 1)


# --------------------------------------------------------------------------- profiles and checks

PROFILE_NAMES = {"z_occupancy": "occupancy", "z_prelease": "prelease", "z_asking_rent": "asking rent",
                 "z_leased_rate": "leased rate"}


def cluster_profile_frame(assigned: DataFrame, points: DataFrame) -> DataFrame:
    """Per community and cluster: size, mean z-scores, and a sentence naming the
    features above ('higher than average') or not above ('lower than average')
    the community's mean."""
    x = assigned.select("floorplan_skey", "week_begin", "community_skey", "cluster").join(
        points.select("floorplan_skey", "week_begin", *Z_FEATURES), ["floorplan_skey", "week_begin"])
    per = x.groupBy("community_skey", "cluster").agg(F.count(F.lit(1)).alias("n"),
                                                     *[F.avg(c).alias(c) for c in Z_FEATURES])
    comm = x.groupBy("community_skey").agg(*[F.avg(c).alias(f"all_{c}") for c in Z_FEATURES])
    p = per.join(comm, "community_skey")
    words = [F.when(F.col(c) > F.col(f"all_{c}"), F.lit(f"higher than average {name}"))
              .otherwise(F.lit(f"lower than average {name}")) for c, name in PROFILE_NAMES.items()]
    return p.select("community_skey", "cluster", "n", *Z_FEATURES, F.concat_ws("; ", *words).alias("description"))


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    return cluster_profile_frame(latest_fits(spark, root), clustering_points(spark, root))


def cluster_overlap_frame(assigned: DataFrame) -> DataFrame:
    """Global cluster ids whose rows come from more than one community, with the
    number of communities.  The id is the table's ``cluster_id`` when it has
    one, else community and local cluster."""
    gid = (F.col("cluster_id") if "cluster_id" in assigned.columns else
           F.concat_ws("-", F.col("community_skey").cast("string"), F.col("cluster").cast("string")))
    return (assigned.groupBy(gid.alias("cluster_id"))
                    .agg(F.count_distinct("community_skey").alias("communities"))
                    .filter(F.col("communities") > 1))


def cluster_overlap_check(spark: SparkSession, root: str) -> DataFrame:
    return cluster_overlap_frame(latest_fits(spark, root))


# --------------------------------------------------------------------------- Ward (numpy, one group)

def ward_merges(x: np.ndarray) -> list[tuple[float, int, int]]:
    """Ward merges of the rows of ``x`` by the nearest-neighbour chain:
    (cost, slot a, slot b) where cost is the rise in within-cluster sum of
    squares and the merged cluster keeps slot a.  Memory is linear in the
    number of points: distances are computed from centroids and sizes."""
    n = len(x)
    cent = x.astype(float).copy()
    size = np.ones(n)
    active = np.ones(n, dtype=bool)
    chain: list[int] = []
    merges = []
    while active.sum() > 1:
        if not chain:
            chain.append(int(np.flatnonzero(active)[0]))
        a = chain[-1]
        idx = np.flatnonzero(active)
        idx = idx[idx != a]
        d = size[a] * size[idx] / (size[a] + size[idx]) * ((cent[idx] - cent[a]) ** 2).sum(axis=1)
        j = int(d.argmin())
        b, cost = int(idx[j]), float(d[j])
        if len(chain) > 1:
            prev = chain[-2]
            dp = size[a] * size[prev] / (size[a] + size[prev]) * ((cent[prev] - cent[a]) ** 2).sum()
            if dp <= cost:
                b, cost = prev, float(dp)
        if len(chain) > 1 and b == chain[-2]:
            chain.pop()
            chain.pop()
            cent[a] = (size[a] * cent[a] + size[b] * cent[b]) / (size[a] + size[b])
            size[a] += size[b]
            active[b] = False
            merges.append((cost, a, b))
        else:
            chain.append(b)
    return merges


def ward_cut(n: int, merges: list[tuple[float, int, int]], k: int) -> np.ndarray:
    """Labels 0..k-1 of the k-cluster cut: the n - k cheapest merges applied."""
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for _, a, b in sorted(merges, key=lambda m: m[0])[: max(n - k, 0)]:
        parent[find(b)] = find(a)
    roots = np.array([find(i) for i in range(n)])
    _, lab = np.unique(roots, return_inverse=True)
    return lab


def wcss(x: np.ndarray, lab: np.ndarray) -> float:
    return float(sum(((x[lab == c] - x[lab == c].mean(axis=0)) ** 2).sum() for c in np.unique(lab)))


WARD_CLUSTERS = 3
WARD_TABLE_MAX = 10


def _ward_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = _in_key_order(pdf)
    x = pdf[Z_FEATURES].to_numpy(dtype=float)
    merges = ward_merges(x)
    lab = ward_cut(len(x), merges, WARD_CLUSTERS)
    return pd.DataFrame({"floorplan_skey": pdf.floorplan_skey.to_numpy(), "week_begin": pdf.week_begin.to_numpy(),
                         "community_skey": pdf.community_skey.to_numpy(), "cluster": lab.astype("int32"),
                         "wcss_3": np.full(len(x), wcss(x, lab))})


def _ward_table_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = _in_key_order(pdf)
    x = pdf[Z_FEATURES].to_numpy(dtype=float)
    merges = ward_merges(x)
    ks = list(range(1, min(WARD_TABLE_MAX, len(x)) + 1))
    return pd.DataFrame({"community_skey": [pdf.community_skey.iloc[0]] * len(ks), "k": ks,
                         "wcss": [wcss(x, ward_cut(len(x), merges, k)) for k in ks]})


def community_ward_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Ward clusters (three) of each community's floorplan-weeks, with the
    three-cluster within-cluster sum of squares."""
    pts = clustering_points(spark, root)
    return groups_to_fit(pts, "community_skey").applyInPandas(
        _ward_group, "floorplan_skey bigint, week_begin date, community_skey bigint, cluster int, wcss_3 double")


def ward_wcss_table(spark: SparkSession, root: str) -> DataFrame:
    """Within-cluster sum of squares of the Ward cuts into 1..10 clusters per
    community, the table for choosing the number of clusters."""
    pts = clustering_points(spark, root)
    return groups_to_fit(pts, "community_skey").applyInPandas(_ward_table_group,
                                                        "community_skey bigint, k int, wcss double")
