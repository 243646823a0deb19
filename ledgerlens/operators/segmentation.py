"""Customer segmentation: k-means on standardized RFM values and persona naming.

MLlib's k-means finds the clusters roughly.  Passes over the points then refine
them until every point sits with its nearest cluster mean.  A pass serves all
numbers of clusters at once, and each extrapolates from the earlier ones, as
plain steps get ever shorter on large customer bases.  Only cluster sums
(k × 3 numbers) ever reach the driver.  Clusters are renumbered by descending mean
spend so that numbering is stable across runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ship_package

FEATURES = ("recency_z", "frequency_z", "monetary_z")
# Persona names by rank of mean spend, highest first; ranks past the list take the last name.
PERSONAS = ("Champions", "Core Loyalists", "Potential Spenders", "At Risk", "Hibernating", "Sparsely Engaged")
CONVERGENCE_TOLERANCE = 1e-6
# Squared distances this small are 0: points on top of each other, as their mean has it.
FLOAT_NOISE = 1e-20
# MLlib's share of the iterations; the rest are refining passes.
ROUGH_ITERATIONS = 20
# Centres that a pass moves by less than this may be final.
SMALL_MOVE = 1e-6
# So many earlier passes count for the next centres.
MEMORY = 6


def _sq_distance(center: list[float], features=FEATURES) -> Column:
    return sum((F.col(f) - F.lit(c)) ** 2 for f, c in zip(features, center))


def _nearest(centers: list[list[float]], features=FEATURES) -> Column:
    dists = [_sq_distance(c, features) for c in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    rule = None
    for i, d in enumerate(dists):
        rule = F.when(d == best, F.lit(i)) if rule is None else rule.when(d == best, F.lit(i))
    return rule.cast("int")


def _is_converged(points: DataFrame, means: list[list[float]], features=FEATURES) -> bool:
    own = F.element_at(F.array(*[_sq_distance(m, features) for m in means]), F.col("cluster") + 1)
    best = F.least(*[_sq_distance(m, features) for m in means]) if len(means) > 1 else own
    worse = points.where(own > best * (1 + CONVERGENCE_TOLERANCE) + FLOAT_NOISE)
    return not worse.take(1)


def cluster_sums(batches: Iterable[pd.DataFrame], centers: dict[int, np.ndarray]) -> Iterator[pd.DataFrame]:
    """Per model and centre: number and sum of the points nearest to it, and their squared distances to it."""
    totals = {k: np.zeros((len(c), c.shape[1] + 2)) for k, c in centers.items()}
    for batch in batches:
        columns = batch.to_numpy("float64").T
        for k, c in centers.items():
            distances = np.stack([sum((x - v) ** 2 for x, v in zip(columns, center)) for center in c])
            nearest = distances.argmin(axis=0)
            for i, values in enumerate((None, distances.min(axis=0), *columns)):
                totals[k][:, i] += np.bincount(nearest, values, len(c))
    yield pd.DataFrame([(k, i, row.tolist()) for k, t in totals.items() for i, row in enumerate(t)],
                       columns=["k", "cluster", "sums"])


def _pass(points: DataFrame, centers: dict[int, np.ndarray], features: Sequence[str]) -> dict[int, tuple[np.ndarray, float]]:
    """The means of the points nearest to each centre, and the points' squared distances to the centres, for every model.

    A centre without points has no mean (NaN).
    """
    parts = points.select(*features).mapInPandas(lambda batches: cluster_sums(batches, centers),
                                                 "k int, cluster int, sums array<double>")
    sums = parts.groupBy("k", "cluster").agg(*[F.sum(F.col("sums")[i]) for i in range(len(features) + 2)])
    totals = {k: np.zeros((len(c), len(features) + 2)) for k, c in centers.items()}
    for k, cluster, *row in sums.collect():
        totals[k][cluster] = row
    with np.errstate(invalid="ignore"):
        return {k: (t[:, 2:] / t[:, :1], float(t[:, 1].sum())) for k, t in totals.items()}


class Refinement:
    """Moves one model's centres to a fixed point of k-means by Anderson acceleration.

    The next centres extrapolate from the last passes.  Where that brings the points no closer to their centres, the
    plain means are taken instead, so the distances fall all the way and the refinement ends.
    """

    def __init__(self, centers: np.ndarray):
        self.centers, self.means, self.error = centers, centers, np.inf
        self.past: list[tuple[np.ndarray, np.ndarray]] = []
        self.plain = True

    def advance(self, means: np.ndarray, error: float) -> bool:
        """Take in a pass over the current centres and choose the next; true if the centres hardly moved."""
        if not self.plain and not error < self.error:
            self.centers, self.past, self.plain = self.means, [], True
            return False
        self.means, self.error = means, error
        move = means - self.centers
        if np.abs(move).max() < SMALL_MOVE:
            return True
        self.past = [*self.past, (means.ravel(), move.ravel())][-MEMORY:]
        self.centers, self.plain = means, True
        if len(self.past) > 1:
            mean_steps, move_steps = (np.diff(np.array(x), axis=0).T for x in zip(*self.past))
            weights = np.linalg.lstsq(move_steps, move.ravel(), rcond=None)[0]
            self.centers, self.plain = means - (mean_steps @ weights).reshape(means.shape), False
        return False


def fit_centers(points: DataFrame, ks: Sequence[int], seed: int = 42, features=FEATURES) -> dict[int, tuple[list, list]]:
    """Converged k-means for every number of clusters in ``ks``: its centres, and the means of the points nearest to each.

    No cluster is empty, and each point that is nearest to a centre is nearest to that cluster's mean, too.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    spark = points.sparkSession
    ship_package(spark)
    vectors = VectorAssembler(inputCols=list(features), outputCol="_features").transform(points.select(*features))
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vectors.count()
        # Many passes over small rows: a few tasks for each core, however many the points came in.
        dealt = vectors.coalesce(2 * spark.sparkContext.defaultParallelism)
        found, left = {}, list(ks)
        for attempt in range(5):
            rough = [KMeans(k=k, seed=seed + attempt, maxIter=ROUGH_ITERATIONS, featuresCol="_features") for k in left]
            with ThreadPool(max(1, len(left))) as pool:  # short jobs that leave cores idle one by one
                models = dict(zip(left, pool.map(inheritable_thread_target(spark)(lambda kind: kind.fit(dealt)), rough)))
            active = {k: Refinement(np.array(m.clusterCenters())) for k, m in models.items() if len(m.clusterCenters()) == k}
            while active:
                for k, (means, error) in _pass(dealt, {k: r.centers for k, r in active.items()}, features).items():
                    if np.isnan(means).any():
                        if active[k].plain:
                            del active[k]  # an empty cluster: start anew
                            continue
                        error = np.inf
                    if active[k].advance(means, error):
                        centers = active[k].centers.tolist()
                        if _is_converged(dealt.withColumn("cluster", _nearest(centers, features)), means.tolist(), features):
                            found[k] = centers, means.tolist()
                            del active[k]
                        else:
                            active[k] = Refinement(means)
            left = [k for k in left if k not in found]
            if not left:
                return found
        raise RuntimeError(f"k-means found no clustering with {left[0]} non-empty clusters")
    finally:
        vectors.unpersist()


def kmeans(points: DataFrame, k: int = 4, seed: int = 42, features=FEATURES) -> DataFrame:
    """Converged k-means: adds ``cluster`` (0..k-1, every cluster non-empty, each point nearest its mean)."""
    return points.withColumn("cluster", _nearest(fit_centers(points, [k], seed, features)[k][0], features))


def number_by_spend(clustered: DataFrame, spend_col: str) -> DataFrame:
    """Renumber clusters 0.. by descending mean ``spend_col`` (ties to the smaller old number)."""
    order = clustered.groupBy("cluster").agg(F.avg(spend_col).alias("_m"))
    # One row per cluster.
    ranked = order.select(F.col("cluster").alias("_old"),
                          (F.row_number().over(Window.orderBy(F.desc("_m"), "cluster")) - 1).cast("int").alias("_new"))
    return (clustered.join(F.broadcast(ranked), clustered["cluster"] == ranked["_old"])
            .drop("cluster", "_old").withColumnRenamed("_new", "cluster"))


def kmeans_segments(z: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Cluster standardized RFM points into ``k`` groups numbered by descending mean monetary_z."""
    return number_by_spend(kmeans(z, k, seed), "monetary_z").select("customer_id", "cluster")


def within_cluster_ss(centers: list[list[float]], means: list[list[float]], features=FEATURES) -> Column:
    """Σ squared distance to the cluster's mean over all points, each in the cluster of its nearest centre."""
    return F.sum(F.element_at(F.array(*[_sq_distance(m, features) for m in means]), _nearest(centers, features) + 1))


def elbow_wcss(z: DataFrame, max_k: int = 8, seed: int = 42) -> DataFrame:
    """Within-cluster sum of squares for k = 1..max_k; k = 1 is the sum of all squared z-scores."""
    models = fit_centers(z, range(2, max_k + 1), seed)
    sums = z.agg(sum(F.sum(F.col(f) ** 2) for f in FEATURES), *[within_cluster_ss(*models[k]) for k in sorted(models)])
    # max_k scalars, one per fitted model.
    return z.sparkSession.createDataFrame([(k, float(v or 0.0)) for k, v in enumerate(sums.first(), 1)], "k int, wcss double")


def persona(rank: Column) -> Column:
    """Persona name for a 1-based spend rank."""
    return F.element_at(F.array(*[F.lit(p) for p in PERSONAS]), F.least(rank, F.lit(len(PERSONAS))))


def cluster_personas(clustered: DataFrame) -> DataFrame:
    """Size, mean recency, frequency and spend per cluster, named by rank of mean spend."""
    summary = clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.avg("recency").alias("_r"), F.avg("frequency").alias("_f"),
        F.avg(F.col("monetary").cast("double")).alias("_m"),
        (F.sum("monetary") / F.count("monetary")).alias("_md"))
    # One row per cluster.
    rank = F.row_number().over(Window.orderBy(F.desc("_m"), "cluster"))
    return summary.select(persona(rank).alias("segment_profile"), F.col("cluster").cast("int"), "size",
                          F.round("_r", 1).alias("avg_recency"), F.round("_f", 1).alias("avg_frequency"),
                          F.round("_md", 2).cast("double").alias("avg_monetary"))
