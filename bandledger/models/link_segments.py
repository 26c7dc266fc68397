"""Cluster logged connections by performance, since their labels do not identify the technology."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandledger.errors import JobError
from bandledger.plans.reliability import LINK_COL, compute_link_medians
from bandledger.workspace import materialize_with_metrics

NUM_SEGMENTS = 5

# K-means can converge to a poor local optimum, so it is restarted until no cluster is empty and the
# within-cluster share of variance is at most GOOD_FIT_THRESHOLD. After FEW_STARTS attempts,
# ACCEPTABLE_FIT_THRESHOLD is enough. If no attempt meets it, the data does not support this many
# clusters and the job fails.
GOOD_FIT_THRESHOLD = 0.1
ACCEPTABLE_FIT_THRESHOLD = 0.2
FEW_STARTS = 5
MAX_STARTS = 20

MEDIAN_COLUMNS = {
    "median_download_mbps": "download_mbps",
    "median_upload_mbps": "upload_mbps",
    "median_latency_ms": "latency_avg_ms",
    "median_jitter_ms": "latency_jitter_ms",
}


def segment_links(samples: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each connection's medians and k-means segment, numbered by ascending download speed.

    Features are log-transformed and standardized, so a doubling has the same weight at any speed.
    """
    valid_links = compute_link_medians(samples, MEDIAN_COLUMNS).filter(
        " AND ".join(f"{name} >= 0" for name in MEDIAN_COLUMNS)
    )
    links = materialize_with_metrics(
        valid_links,
        **{f"mean_{name}": F.avg(F.log1p(name)) for name in MEDIAN_COLUMNS},
        **{f"std_{name}": F.stddev_pop(F.log1p(name)) for name in MEDIAN_COLUMNS},
    )
    scaled_columns = {
        f"scaled_{name}": (F.log1p(name) - links.measures[f"mean_{name}"]) / stddev
        for name in MEDIAN_COLUMNS
        if (stddev := links.measures[f"std_{name}"])
    }
    if not scaled_columns:
        return links.frame.withColumn("segment", F.lit(0))

    assembler = VectorAssembler(inputCols=list(scaled_columns), outputCol="features")
    features_df = assembler.transform(links.frame.withColumns(scaled_columns))
    required_clusters = (
        features_df.select(*scaled_columns).distinct().limit(num_segments).count()
    )
    fits = []
    for seed in range(MAX_STARTS):
        # Restarts also use more initialization steps to find distinct initial centroids.
        model = KMeans(
            k=num_segments, seed=seed, initSteps=2 + 2 * min(seed, FEW_STARTS)
        ).fit(features_df)
        nonempty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        unexplained_ratio = model.summary.trainingCost / (
            links.rows * len(scaled_columns)
        )
        if (
            nonempty_clusters >= required_clusters
            and unexplained_ratio <= ACCEPTABLE_FIT_THRESHOLD
        ):
            fits.append((unexplained_ratio, seed, model))
        if fits and (min(fits)[0] <= GOOD_FIT_THRESHOLD or seed + 1 >= FEW_STARTS):
            break
    if not fits:
        raise JobError(
            f"No {num_segments} segments leave at most {ACCEPTABLE_FIT_THRESHOLD:.0%} of the variance"
        )

    best_model = min(fits)[-1]
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = F.get(segment_ids, "prediction").alias("segment")
    return best_model.transform(features_df).select(LINK_COL, *MEDIAN_COLUMNS, segment)
