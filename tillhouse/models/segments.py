"""Customer segmentation by share of spend per department."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    desc,
    lit,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from tillhouse.functions.keys import CUSTOMER
from tillhouse.functions.measures import (
    is_purchase,
    coalesce_zero,
    safe_divide,
    total_amount,
)
from tillhouse.operators.products import attach_required_attribute
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialized

# Smaller distances are floating-point error from averaging identical profiles.
_DISTANCE_TOLERANCE = 1e-12


def cluster_customers_by_spend(
    member_lines: DataFrame,
    product_master: DataFrame,
    segments: int = 8,
    restarts: int = 3,
) -> DataFrame:
    """Cluster customers by department spend shares, keeping the best of several k-means runs."""
    profiles = materialized(_build_spend_profiles(member_lines, product_master))
    distinct_sample = profiles.select("profile").distinct().take(segments + 1)
    if len(distinct_sample) <= segments:
        # Assign each distinct profile its own segment.
        centroids = array(*(lit(row.profile) for row in sorted(distinct_sample))).cast(
            "array<array<double>>"
        )
        segment = (array_position(centroids, col("profile")) - 1).cast("int")
        return profiles.withColumns({"segment": segment, "distance": lit(0.0)}).drop(
            "profile"
        )

    features_df = profiles.withColumn("features", array_to_vector("profile"))

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=segments, seed=seed, maxIter=40, tol=2e-3, predictionCol="segment"
        )
        return kmeans.fit(features_df)

    models = run_concurrently(profiles.sparkSession, fit_kmeans, range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assignments = best_model.transform(features_df).drop("features")
    return _fill_empty_segments(
        assignments, segments, width=len(distinct_sample[0].profile)
    ).drop("profile")


def _build_spend_profiles(
    member_lines: DataFrame, product_master: DataFrame
) -> DataFrame:
    departments = product_master.agg(sort_array(collect_set("lvl2_id"))).scalar()
    shares = transform(
        "departments",
        lambda dept: coalesce_zero(safe_divide(col("by")[dept], "spend_amt")),
    )
    return (
        attach_required_attribute(
            member_lines.filter(is_purchase()), product_master, "lvl2_id"
        )
        .groupBy(CUSTOMER, "lvl2_id")
        .agg(total_amount().alias("amount"))
        .groupBy(CUSTOMER)
        .agg(
            total_amount("amount").alias("spend_amt"),
            map_from_entries(collect_list(struct("lvl2_id", "amount"))).alias("by"),
        )
        .withColumn("departments", departments)
        .select(CUSTOMER, "spend_amt", shares.alias("profile"))
    )


def _fill_empty_segments(
    assignments: DataFrame, segments: int, width: int
) -> DataFrame:
    """Add the ``distance`` to the centroid, moving the farthest profile to each empty segment."""
    centroid = array(*(avg(col("profile")[i]) for i in range(width)))
    squared_diffs = zip_with("profile", "mean", lambda x, mean: (x - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    while True:
        centroids = assignments.groupBy("segment").agg(centroid).take(segments)
        centroid_map = create_map(*(lit(value) for row in centroids for value in row))
        with_distance = assignments.withColumn(
            "mean", centroid_map[col("segment")]
        ).select(*assignments.columns, distance.alias("distance"))
        empty_segments = set(range(segments)) - {row.segment for row in centroids}
        farthest = (
            with_distance.orderBy(desc("distance"), CUSTOMER).first()
            if empty_segments
            else None
        )
        if not farthest or farthest.distance < _DISTANCE_TOLERANCE:
            return with_distance
        new_segment = when(col("profile") == lit(farthest.profile), min(empty_segments))
        assignments = assignments.withColumn(
            "segment", coalesce(new_segment, "segment")
        )
