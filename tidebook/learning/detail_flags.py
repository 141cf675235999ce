"""Predict whether a management type is recorded in detail from the completeness of its records.

Each feature is the fraction of a type's records with a given attribute populated. The model is a
linear discriminant with one pooled variance per feature. Its sufficient statistics are sums over
the labelled types, so leave-one-out scoring subtracts a type's contribution instead of refitting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    log,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from tidebook.functions.logic import to_flag, all_not_null
from tidebook.functions.text import parse_limit_amount
from tidebook.operators.cleaning import blanks_to_null

# Added to each variance so that a feature that is constant across labelled types cannot dominate.
_VARIANCE_FLOOR = 0.05

_TYPE_COLUMNS = ("management_type", "n_rows", "detailed")


def suggest_detail_flags(records: DataFrame, types: DataFrame) -> DataFrame:
    """Estimate the probability that each type is detailed, without using its own name or flag."""
    profiles = _build_type_profiles(records).join(
        types.select("management_type", "detailed"), "management_type", "left"
    )
    shares = profiles.select(
        *_TYPE_COLUMNS, posexplode("shares").alias("trait", "share")
    )

    share = col("share")
    is_detailed = col("detailed") == "YES"
    is_positive = to_flag(is_detailed)
    is_negative = to_flag(~is_detailed)
    terms = {
        "n_yes": is_positive,
        "n_no": is_negative,
        "sum_yes": is_positive * share,
        "sum_no": is_negative * share,
        "squares": (is_positive + is_negative) * share * share,
    }
    feature_stats = shares.groupBy("trait").agg(
        *[F.sum(term).alias(name) for name, term in terms.items()]
    )
    # Safe to broadcast: one row per feature, regardless of the number of types.
    leave_one_out_stats = shares.join(broadcast(feature_stats), "trait").withColumns(
        {name: col(name) - term for name, term in terms.items()}
    )

    prior_log_odds = log((F.max("n_yes") + 1) / (F.max("n_no") + 1))
    probability = F.round(
        1 / (1 + exp(-prior_log_odds - F.sum(_log_likelihood_ratio()))), 9
    )
    scored = leave_one_out_stats.groupBy(*_TYPE_COLUMNS).agg(
        probability.alias("p_detailed")
    )
    return scored.withColumn(
        "suggested", when(col("p_detailed") >= 0.5, "YES").otherwise("NO")
    )


def _build_type_profiles(records: DataFrame) -> DataFrame:
    features = [
        parse_limit_amount("value"),
        col("value_units"),
        coalesce("value", col("start_day").cast("string")),
        col("start_day"),
        col("end_day"),
        coalesce("start_time", "end_time"),
    ]
    fill_rates = array(*[avg(to_flag(feature.isNotNull())) for feature in features])
    with_type = blanks_to_null(records).filter(all_not_null("management_type"))
    return with_type.groupBy("management_type").agg(
        count("*").alias("n_rows"), fill_rates.alias("shares")
    )


def _log_likelihood_ratio() -> Column:
    """Return one feature's contribution to the log odds, or 0 if either class has no examples."""
    mean_yes = try_divide("sum_yes", "n_yes")
    mean_no = try_divide("sum_no", "n_no")
    scatter = col("squares") - mean_yes * col("sum_yes") - mean_no * col("sum_no")
    variance = try_divide(scatter, col("n_yes") + col("n_no")) + _VARIANCE_FLOOR
    return zeroifnull(
        (mean_yes - mean_no) * (col("share") - (mean_yes + mean_no) / 2) / variance
    )
