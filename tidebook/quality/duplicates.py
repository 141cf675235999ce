"""Detect duplicate ids in the export and rules entered under multiple ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, expr, sha2, to_json, unhex

from tidebook.functions.logic import matching_condition_names, all_not_null
from tidebook.operators.cleaning import blanks_to_null
from tidebook.operators.joins import join_null_safe
from tidebook.operators.screening import split_by_bloom_filter


def repeated_ids(records: DataFrame) -> DataFrame:
    """Return the row count, distinct version count and differing columns for each duplicate id.

    Ids are counted first, so full records are shuffled and compared only for the duplicates.
    """
    columns = records.drop("regulation_id").columns
    records_with_id = records.filter(all_not_null("regulation_id"))
    duplicate_ids = (
        records_with_id.groupBy("regulation_id").count().filter(col("count") > 1)
    )
    candidates, _ = split_by_bloom_filter(
        records_with_id, duplicate_ids, ["regulation_id"]
    )
    normalized = join_null_safe(
        candidates, duplicate_ids, ["regulation_id"], "left_semi"
    ).selectExpr(
        "regulation_id",
        *[f"coalesce(string(`{name}`), '') AS `{name}`" for name in columns],
    )
    versions = normalized.groupBy(normalized.columns).count()
    diff_columns = matching_condition_names(
        {name: F.min(name) != F.max(name) for name in columns}
    )
    return versions.groupBy("regulation_id").agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_versions"),
        array_join(diff_columns, ",").alias("differing_columns"),
    )


def find_duplicate_rules(records: DataFrame) -> DataFrame:
    """Map each duplicate rule's id to the lowest id with the same content, ignoring ``notes``.

    Only a SHA-256 digest of each rule is shuffled. Each id is paired with the lowest id rather
    than with every other duplicate, so the cost stays linear even for a heavily duplicated rule.
    """
    rule_content = expr("struct(* EXCEPT (regulation_id))")
    rule_hashes = (
        blanks_to_null(records.drop("notes"))
        .filter(all_not_null("regulation_id"))
        .select(unhex(sha2(to_json(rule_content), 256)).alias("rule"), "regulation_id")
        .distinct()
    )
    rule_groups = rule_hashes.groupBy("rule").agg(
        F.min("regulation_id").alias("first_id"), count("*").alias("n_ids")
    )
    duplicates = join_null_safe(
        rule_hashes, rule_groups.filter(col("n_ids") > 1), ["rule"]
    )
    return (
        duplicates.filter("regulation_id > first_id")
        .select("regulation_id", "first_id")
        .distinct()
    )
