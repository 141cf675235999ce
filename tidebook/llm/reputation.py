"""A URL filter that learns host reputation from labelled pages using empirical Bayes.

The model is hierarchical: a site's bad-page rate has a beta prior centred on its registered
domain's rate, a domain's on its suffix's, and a suffix's on the global rate. Each level's prior
strength is estimated from the labels. Sites with few labels are shrunk towards their parent, sites
with many are scored on their own labels, and one very large site cannot dominate its domain.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    when,
    zeroifnull,
)

from tidebook.llm.columns import named
from tidebook.llm.rows import pack_rows, unpack_rows
from tidebook.llm.urls import (
    COMPOUND_SUFFIXES,
    UrlRule,
    extract_host,
    parse_host,
    match_longest_rule,
    extract_path,
)
from tidebook.operators.joins import join_lookup
from tidebook.sources.scratch import materialize

_LEVELS = ("suffix", "domain", "site")

# Prior strength is a pseudo-count of labelled pages. These are its minimum, its maximum, and the
# default for a level that has no siblings to estimate it from.
_WEAKEST = 1.0
_STRONGEST = 1000.0
_UNKNOWN_STRENGTH = 10.0


@dataclass(frozen=True)
class LevelStats:
    """Effective ``pages`` and ``bad`` counts per site, domain or suffix, and the prior strength."""

    name: str
    evidence: DataFrame
    strength: float


@dataclass(frozen=True)
class ReputationModel:
    """Per-level statistics, ordered from suffix to site, and the global effective counts."""

    levels: tuple[LevelStats, ...]
    pages: float
    bad: float
    suffixes: Collection[str]


def fit_reputation(
    labelled_pages: DataFrame,
    url_column: str = "url",
    bad_column: str = "bad",
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> ReputationModel:
    """Fit the model on all rows with a non-null label. Duplicate rows are each counted."""
    host_parts = parse_host(extract_host(named(url_column)), suffixes)
    evidence = labelled_pages.filter(named(bad_column).isNotNull()).select(
        *(host_parts[name].alias(name) for name in _LEVELS),
        lit(1.0).alias("pages"),
        named(bad_column).cast("boolean").cast("double").alias("bad"),
    )
    levels, weight = [], lit(1.0)
    for depth in reversed(range(len(_LEVELS))):
        evidence = materialize(
            _aggregate_evidence(evidence, weight, _LEVELS[: depth + 1]), "url-evidence"
        )
        levels.insert(
            0,
            LevelStats(
                _LEVELS[depth],
                evidence,
                _estimate_prior_strength(evidence, _LEVELS[:depth]),
            ),
        )
        weight = _page_weight(levels[0].strength)
    return ReputationModel(
        tuple(levels), *_aggregate_evidence(evidence, weight, ()).first(), suffixes
    )


def classify_urls(
    pages: DataFrame,
    model: ReputationModel,
    rules: Iterable[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound``.

    The longest matching rule determines the verdict. If none matches, a page is blocked when the
    lower bound on its site's bad-page rate, at the given ``confidence``, exceeds ``max_bad_rate``.
    An unlabelled site falls back to its domain and suffix; if the model has no labels, only rules
    block pages. A URL that is null or lacks ``://`` gets an empty host and path. Each input row,
    including duplicates, produces one output row.
    """
    url = named(url_column)
    packed = pack_rows(
        pages, id=named(id_column), host=extract_host(url), path=extract_path(url)
    )
    hosts = materialize(packed.select("host").distinct(), "hosts")
    scores = materialize(score_hosts(hosts, model, confidence), "host-scores")
    rule = match_longest_rule(col("host"), col("path"), rules)
    model_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    classified = join_lookup(packed, scores, "host", ["id", "path"]).withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], model_verdict)}
    )
    return unpack_rows(
        classified, "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def score_hosts(
    hosts: DataFrame, model: ReputationModel, confidence: float = 0.95
) -> DataFrame:
    """Return each ``host`` with the posterior mean and lower bound of its bad-page rate."""
    posteriors = hosts.select("host").withColumns(
        parse_host(col("host"), model.suffixes)
        | {"alpha": lit(1 + model.bad), "beta": lit(1 + model.pages - model.bad)}
    )
    for level in model.levels:
        evidence = level.evidence.select(level.name, "pages", "bad")
        with_evidence = join_lookup(posteriors, evidence, level.name, ["host"]).fillna(
            0.0
        )
        posteriors = with_evidence.withColumns(_posterior_columns(level.strength)).drop(
            "pages", "bad"
        )

    @arrow_udf("double")
    def lower_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantile(alpha.to_numpy(), beta.to_numpy(), 1 - confidence)
        )

    return posteriors.select(
        "host",
        expr("alpha / (alpha + beta)").alias("bad_rate"),
        lower_bound("alpha", "beta").alias("bad_rate_bound"),
    )


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Approximate the quantiles of beta distributions to about three digits.

    Numerically integrates the log-odds density, which is unimodal, on a grid whose spacing grows
    with the distance from the mode.
    """
    edges = np.linspace(-8, 8, 513)
    midpoints = (edges[1:] + edges[:-1]) / 2
    quantiles = np.empty(len(alpha))
    for i, (a, b) in enumerate(zip(alpha, beta, strict=True)):
        mode = np.log(a / b)
        scale = min(np.sqrt(1 / a + 1 / b), 4)
        log_odds = mode + scale * np.sinh(midpoints)
        log_density = a * log_odds - (a + b) * np.logaddexp(0, log_odds)
        cumulative_mass = np.cumsum(
            np.exp(log_density - log_density.max()) * np.cosh(midpoints)
        )
        grid_position = np.interp(
            probability * cumulative_mass[-1], cumulative_mass, edges[1:]
        )
        quantiles[i] = np.exp(-np.logaddexp(0, -mode - scale * np.sinh(grid_position)))
    return quantiles


def _page_weight(strength: float) -> Column:
    """Return each page's weight at the parent level, discounted for within-group correlation."""
    return (strength + 1) / (strength + col("pages"))


def _aggregate_evidence(
    evidence: DataFrame, weight: Column, keys: Iterable[str]
) -> DataFrame:
    weighted_sums = (
        zeroifnull(F.sum(weight * col(name))).alias(name) for name in ("pages", "bad")
    )
    return evidence.groupBy(*keys).agg(*weighted_sums)


def _estimate_prior_strength(evidence: DataFrame, parent_keys: Iterable[str]) -> float:
    """Estimate prior strength from overdispersion among siblings (Kleinman's method of moments)."""
    parent_stats = evidence.groupBy(*parent_keys).agg(
        expr("sum(bad) / sum(pages)").alias("rate"),
        expr("sum(bad * bad / pages) - pow(sum(bad), 2) / sum(pages)").alias("scatter"),
        expr("sum(pages) - sum(pages * pages) / sum(pages)").alias("leverage"),
        expr("count(*) - 1").alias("freedom"),
    )
    excess_variance, max_excess = parent_stats.selectExpr(
        "sum(scatter - rate * (1 - rate) * freedom)",
        "sum(rate * (1 - rate) * (leverage - freedom))",
    ).first()
    if max_excess is None or max_excess < 1e-6:
        return _UNKNOWN_STRENGTH
    return (
        min(max(max_excess / excess_variance - 1, _WEAKEST), _STRONGEST)
        if excess_variance > 0
        else _STRONGEST
    )


def _posterior_columns(strength: float) -> dict[str, Column]:
    """Return the child's posterior ``alpha`` and ``beta``.

    The prior is the parent's posterior without this child's contribution, scaled down according to
    ``strength``. The child's own counts are then added.
    """
    child_counts = {"alpha": col("bad"), "beta": col("pages") - col("bad")}
    leave_one_out = {
        name: greatest(col(name) - _page_weight(strength) * count, lit(1e-6))
        for name, count in child_counts.items()
    }
    prior_scale = strength / (
        leave_one_out["alpha"] + leave_one_out["beta"] + strength + 1
    )
    return {
        name: prior_scale * leave_one_out[name] + count
        for name, count in child_counts.items()
    }
