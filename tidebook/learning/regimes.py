"""Zones that are managed alike, found by k-means on their mix of management categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    upper,
    when,
)
from pyspark.sql.types import StructType

from tidebook.functions.logic import all_not_null
from tidebook.operators.cleaning import blanks_to_null
from tidebook.operators.joins import join_lookup, join_null_safe
from tidebook.operators.shares import count_regulations, add_share_of_total
from tidebook.sources.scratch import materialize
from tidebook.sources.table import Table

NUM_CLUSTERS = 8

_FEATURE_SCHEMA = StructType().add("zone", "string").add("features", VectorUDT())


def build_zone_profiles(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Per listed zone and category, its ``share`` of the zone's ``n_regulations``."""
    rows = blanks_to_null(records).select(
        "regulation_id", "zone", upper("management_category").alias("category")
    )
    counts = count_regulations(
        rows.filter(all_not_null(*rows.columns)), ["zone", "category"]
    )
    listed = counts.join(zones.select("zone").distinct(), "zone")
    return add_share_of_total(listed, ["zone"]).select(
        "zone",
        col("tot").alias("n_regulations"),
        "category",
        col("perc").alias("share"),
    )


def assign_clusters(profiles: DataFrame, regimes: int = NUM_CLUSTERS) -> DataFrame:
    """The profiles with each zone's ``regime``. Equal profiles get the same one."""
    if profiles.isEmpty():
        return profiles.withColumn("regime", lit(0))
    points = _build_sparse_vectors(profiles)
    model = KMeans(k=regimes, seed=1, tol=1e-3, predictionCol="regime").fit(points)
    return profiles.join(model.transform(points).select("zone", "regime"), "zone")


def compute_centroids(assigned: DataFrame) -> DataFrame:
    """Per regime and category, the regime's ``n_zones`` and their plain ``mean_share``."""
    sizes = assigned.groupBy("regime").agg(count_distinct("zone").alias("n_zones"))
    sums = assigned.groupBy("regime", "category").agg(F.sum("share").alias("total"))
    mean = (col("total") / col("n_zones")).alias("mean_share")
    return sums.join(sizes, "regime").select("regime", "n_zones", "category", mean)


def compute_centroid_distances(assigned: DataFrame, means: DataFrame) -> DataFrame:
    """Each zone's Euclidean distance from the mean profile of its regime.

    A zone has rows only for the categories that it uses. The others contribute the squares of
    their means, which is the regime's sum of squares less that of the categories used.
    """
    mean = col("mean_share")
    regime = Window.partitionBy("regime")
    means = means.withColumns(
        {
            "squares": F.sum(mean * mean).over(regime),
            "categories": count("*").over(regime),
        }
    )
    used = F.sum(F.pow(col("share") - mean, 2))
    unused = when(
        count("*") < F.max("categories"), F.max("squares") - F.sum(mean * mean)
    )
    return (
        join_null_safe(assigned, means, ["regime", "category"])
        .groupBy("zone", "n_regulations", "regime")
        .agg(sqrt(used + greatest(unused, lit(0.0))).alias("distance"))
    )


def run_clustering(
    records: DataFrame, zones: DataFrame, output: str, regimes: int = NUM_CLUSTERS
) -> DataFrame:
    """Store each regime's size and mean profile at ``output``, and return the zones' regimes."""
    assigned = assign_clusters(
        materialize(build_zone_profiles(records, zones), "zone-profiles"), regimes
    )
    means = Table(records.sparkSession, output).replace(compute_centroids(assigned))
    return compute_centroid_distances(assigned, means)


def _build_sparse_vectors(profiles: DataFrame) -> DataFrame:
    """Each zone as a sparse vector with an axis for every category.

    SQL cannot make such a vector, but it can write the struct in which Parquet stores one.
    """
    axes = (
        profiles.select("category")
        .distinct()
        .selectExpr(
            "category",
            "row_number() OVER (ORDER BY category) - 1 AS axis",
            "int(count(*) OVER ()) AS size",
        )
    )
    entries = (
        join_lookup(profiles, materialize(axes, "axes"), "category", ["zone"])
        .groupBy("zone", "size")
        .agg(sort_array(collect_list(struct("axis", "share"))).alias("entries"))
    )
    vector = (
        "struct(0Y AS type, size, entries.axis AS indices, entries.share AS values)"
    )
    return materialize(
        entries.selectExpr("zone", f"{vector} AS features"),
        "zone-points",
        _FEATURE_SCHEMA,
    )
