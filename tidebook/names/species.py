"""Entity resolution for species that appear under multiple names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct

from tidebook.functions.logic import all_not_null
from tidebook.operators.cleaning import blanks_to_null, clean_codes
from tidebook.operators.graphs import connected_components
from tidebook.operators.joins import join_lookup, join_null_safe
from tidebook.schema import HIGH_CARDINALITY_COLUMNS
from tidebook.sources.scratch import materialize


def species_identities(records: DataFrame) -> DataFrame:
    """Map each name to its identity: the connected component of names linked by taxon codes.

    Names that share a code are linked only to that code's minimum name, rather than pairwise.
    """
    cleaned = blanks_to_null(clean_codes(records)).filter(all_not_null("common_name"))
    name_codes = materialize(
        cleaned.select("common_name", "species_itis").distinct(), "code-uses"
    )
    coded = name_codes.filter(all_not_null("species_itis"))
    min_names = coded.groupBy("species_itis").agg(F.min("common_name").alias("other"))
    edges = join_null_safe(coded, min_names, ["species_itis"]).withColumnRenamed(
        "common_name", "node"
    )
    components = connected_components(edges).toDF("common_name", "least_name")

    def add_identity(df: DataFrame, *spread_by: str) -> DataFrame:
        joined = join_lookup(df, components, "common_name", spread_by)
        return joined.withColumn("identity_name", coalesce("least_name", "common_name"))

    names = add_identity(name_codes, "species_itis")
    name_code_counts = names.groupBy("identity_name").agg(
        count_distinct("common_name").alias("n_names"),
        count_distinct("species_itis").alias("n_codes"),
    )
    regulation_counts = (
        add_identity(cleaned, "regulation_id", *HIGH_CARDINALITY_COLUMNS)
        .groupBy("identity_name")
        .agg(count_distinct("regulation_id").alias("n_regulations"))
    )
    identity_counts = name_code_counts.join(regulation_counts, "identity_name")
    return join_null_safe(
        names.select("common_name", "identity_name").distinct(),
        identity_counts,
        ["identity_name"],
    )
