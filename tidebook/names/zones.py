"""Rename resolution and fuzzy matching for zone names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from tidebook.functions.logic import all_not_null
from tidebook.functions.text import normalize_upper
from tidebook.operators.edit_distance import find_nearest_names
from tidebook.operators.graphs import resolve_pointer_chains
from tidebook.sources.scratch import materialize


def rename_chains(zones: DataFrame) -> DataFrame:
    """Resolve each zone to its final name and hop count, flagging chains that enter a cycle.

    If a zone has multiple new names, the one that sorts first is followed.
    """
    zone = col("zone")
    new_name = col("new_zone_name")
    renamed_to = when((new_name != "") & (new_name != zone), new_name)
    successors = (
        zones.filter(zone != "")
        .groupBy(zone.alias("node"))
        .agg(F.min(renamed_to).alias("target"))
    )
    chains = resolve_pointer_chains(successors.filter(all_not_null("target")))
    terminates = coalesce("ends", lit(True))
    return (
        successors.select("node")
        .join(chains, "node", "left")
        .select(
            col("node").alias("zone"),
            when(terminates, coalesce("target", "node")).alias("final_zone"),
            when(terminates, zeroifnull("hops")).cast("int").alias("hops"),
            (~terminates).alias("never_ends"),
        )
    )


def suggest_zones(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Suggest the nearest known zone within two edits of each unmatched zone.

    Case and spacing are ignored when measuring the distance.
    """
    has_zone = col("zone") != ""
    known = zones.filter(has_zone).select("zone").distinct()
    counts = records.filter(has_zone).groupBy("zone").agg(count("*").alias("n_rows"))
    unmatched = counts.join(known, "zone", "left_anti").withColumn(
        "text", normalize_upper("zone")
    )
    unmatched = materialize(unmatched, "unlisted-zones")
    normalized_name = normalize_upper("zone").alias("name")
    candidates = known.groupBy(normalized_name).agg(F.min("zone").alias("suggestion"))

    nearest = find_nearest_names(
        unmatched.select("text").distinct(), candidates.select("name")
    )
    suggestions = unmatched.join(nearest.join(candidates, "name"), "text", "left")
    return suggestions.select("zone", "n_rows", "suggestion", "distance")
