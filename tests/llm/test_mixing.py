"""Tests for source targets against a reference allocation, and systematic sampling guarantees."""

import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    row_counts,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.rows import NO_BROADCAST
from tidebook.llm.mixing import Mixture, explicit_weights, mix_sources, plan_mix
from tidebook.llm.queries import training_mixture


def make_corpus():
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["src10", "src2", "Z", "é", "\uffff", "🐟", None]
    sizes = (int(rng.lognormvariate(3, 1)) for _ in range(3000))
    return [
        (100 + n, "word " * size, "aa", rng.choice(sources))
        for n, size in enumerate(sizes)
    ]


def reference_source_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped_targets = dict(zip(sorted_sources, cycle([5, 2, 1]))), {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            s: 2 * sizes[s]
            for s, weight in uncapped_weights.items()
            if scale * weight > 2 * sizes[s]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


@pytest.mark.parametrize(
    "rows", [make_corpus(), edge_case_rows()], ids=["hot source", "odd"]
)
def test_every_source_is_within_one_document_of_target(spark, configure, rows):
    configure(NO_BROADCAST)
    input_df = with_conflicting_columns(
        create_documents_df(spark, rows), "size", "Target", "weight"
    )
    plan_rows = plan_mix(input_df, training_mixture()).collect()
    rows_by_source = defaultdict(list)
    assert row_counts(plan_rows, "doc_id", "text", "lang", "source") == Counter(rows)
    assert_extra_columns_preserved(plan_rows[0])
    for row in plan_rows:
        assert row.size == len(split_words(row.text))
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_source_targets(sizes).items():
        source_rows, epochs = rows_by_source[source], target / max(sizes[source], 1)
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert all(
            abs(row.copies - epochs) < 1 and row.copies <= 2 for row in source_rows
        )
        assert (
            abs(sum(row.copies for row in source_rows) - epochs * len(source_rows)) <= 1
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows)


def test_mix_matches_plan_after_repartition_and_varies_by_seed(spark):
    input_df = create_documents_df(spark, make_corpus())
    weight = explicit_weights({"hot": 1, None: 3})
    plan_rows = plan_mix(input_df, Mixture(weight, 0.3, 4)).collect()
    mixed_rows = mix_sources(input_df.repartition(5), Mixture(weight, 0.3, 4)).collect()
    assert row_counts(mixed_rows, "doc_id") == Counter(
        {(row.doc_id,): row.copies for row in plan_rows}
    )
    assert {row.source for row in mixed_rows} == {"hot", None}
    reseeded_df = mix_sources(input_df, Mixture(weight, 0.3, 4, seed=1))
    assert reseeded_df.columns == input_df.columns
    assert row_counts(reseeded_df.collect(), "doc_id") != row_counts(
        mixed_rows, "doc_id"
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]], ids=["empty", "wordless"])
def test_plans_zero_copies_for_empty_or_blank_input(spark, rows):
    plan_rows = plan_mix(create_documents_df(spark, rows), training_mixture()).collect()
    assert [(row.target, row.copies) for row in plan_rows] == [(0, 0)] * len(rows)


def test_texts_are_shuffled_once(spark, capsys):
    mix_sources(create_documents_df(spark, make_corpus()), training_mixture()).explain(
        "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*\brow#", capsys.readouterr().out)) == 1
