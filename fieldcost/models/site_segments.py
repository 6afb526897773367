"""Cluster customer sites into segments by service profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from fieldcost.functions.times import HOUR
from fieldcost.operators.history import filter_plausible_visits
from fieldcost.scale.staging import stage

_SITE_KEY = ("customer_name", "site_name")
_SITES_PER_TASK = 25_000


def segment_sites(
    history: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster sites by visit volume, visit duration, planned work and recalls, using k-means.

    K-means can converge to a poor local optimum, so the best of `num_runs` seeded runs is kept.
    """
    sites = stage(
        filter_plausible_visits(history.dropna(subset=list(_SITE_KEY)))
        .groupBy(*_SITE_KEY)
        .agg(
            count("*").alias("visits"),
            (F.sum("on_site_seconds") / count("*") / HOUR).alias("mean_hours"),
            _job_type_share("PPM").alias("ppm_share"),
            _job_type_share("RECALL").alias("recall_share"),
        )
    )
    num_sites, features = _standardize_features(sites)
    if features is None:
        return sites.withColumn("segment", lit(0))

    with_features = sites.withColumn("features", features)
    # Seeded initialization depends on row position, so partition and sort deterministically.
    num_partitions = 2 + num_sites // _SITES_PER_TASK
    ordered = with_features.repartition(
        num_partitions, *_SITE_KEY
    ).sortWithinPartitions(*_SITE_KEY)
    training = ordered.select("features").persist()
    try:
        # The default solver fails when there are fewer distinct feature vectors than segments.
        kmeans = KMeans(
            k=num_segments, maxIter=50, tol=1e-2, solver="row", predictionCol="segment"
        )
        models = [kmeans.setSeed(seed).fit(training) for seed in range(num_runs)]
    finally:
        training.unpersist()
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / num_sites, 9)
    )
    return best_model.transform(with_features).drop("features")


def _standardize_features(sites: DataFrame) -> tuple[int, Column | None]:
    """Return the site count and a vector of the four features, scaled to mean 0 and variance 1.

    The vector is None if every feature has zero variance.
    """
    features = [log("visits"), col("mean_hours"), col("ppm_share"), col("recall_share")]
    moments = [
        struct(F.round(avg(x), 10), F.round(stddev_pop(x), 10)) for x in features
    ]
    num_sites, *stats = sites.agg(count("*"), *moments).first()
    if not any(stddev for _, stddev in stats):
        return num_sites, None
    scaled = [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(features, stats)
    ]
    return num_sites, array_to_vector(array(*scaled))


def _job_type_share(job_type: str) -> Column:
    return count_if(col("job_type") == job_type) / count("*")
