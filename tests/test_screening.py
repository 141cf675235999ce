"""Tests for using a Bloom filter to separate out rows that cannot match."""

from tests.rows import create_df, collect_tuples
from tidebook.operators import screening


def test_bloom_filter_has_no_false_negatives_or_lost_rows_despite_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(screening, "_WORD_BITS", 3)
    keys = [None, *range(-500, 500)]
    df = create_df(spark, zip(keys * 2), "id bigint")
    keys_df = create_df(spark, zip(keys[::9]), "id int")
    candidates, unmatched = (
        collect_tuples(split_df)
        for split_df in screening.split_by_bloom_filter(df, keys_df, ["id"])
    )
    assert set(zip(keys[::9])) < set(candidates) and not set(candidates) & set(
        unmatched
    )
    assert len(candidates) + len(unmatched) == 2 * len(keys) and len(unmatched) > len(
        keys
    )
