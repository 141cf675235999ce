"""Tests comparing the distributed algorithms to brute-force results."""

import random
from datetime import date

import pytest

from tests.rows import create_df, collect_tuples
from tidebook.operators.edit_distance import find_nearest_names
from tidebook.operators.graphs import connected_components, resolve_pointer_chains

CLAIM_SCHEMA = "subject int, first_day date, last_day date, rank int"


def test_resolves_pointer_chains_and_detects_cycles(spark):
    pointers = {node: node + 1 for node in range(70)}
    pointers |= {100: 101, 101: 102, 102: 100, 103: 100, 110: 111, 111: 110, 120: 35}
    paths_df = resolve_pointer_chains(
        create_df(spark, pointers.items(), "node int, target int")
    )
    assert collect_tuples(paths_df.filter("NOT ends"), "node") == [
        (100,),
        (101,),
        (102,),
        (103,),
        (110,),
        (111,),
    ]
    expected = [(node, 70, 70 - node) for node in range(70)] + [(120, 70, 36)]
    assert collect_tuples(paths_df.filter("ends"), "node", "target", "hops") == expected


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(5).sample(range(1000), 150)
    path = nodes[:100]
    star = nodes[100:148]
    pair = nodes[148:]
    edges = [
        *zip(path, path[1:]),
        *[(max(star), node) for node in star],
        pair,
        pair[::-1],
    ]
    expected = [
        (node, min(component))
        for component in (path, star, pair)
        for node in component
        if node != min(component)
    ]
    components_df = connected_components(create_df(spark, edges, "node int, other int"))
    assert collect_tuples(components_df) == sorted(expected)


def edit_distance(source: str, target: str) -> int:
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for diagonal, up, target_char in zip(prev_row, prev_row[1:], target):
            row.append(
                min(diagonal + (source_char != target_char), up + 1, row[-1] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("crowd", [3, 1000])
def test_find_nearest_names_matches_brute_force(spark, crowd):
    # The names and typos are synthetic test data.
    rng = random.Random(8)

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "A", "É", "Z"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    def generate_word():
        return "".join(rng.choices("ABCÉ", k=rng.randrange(7)))

    names = {
        template.format(generate_word())
        for template in ("{}", "OFF {} REEF", "THE FAR SIDE OF {}") * 40
    }
    texts = {add_typos(name) for name in sorted(names) * 3}
    nearest = {
        text: min((edit_distance(text, name), name) for name in names) for text in texts
    }
    matches_df = find_nearest_names(
        create_df(spark, zip(texts), "text string"),
        create_df(spark, zip(names), "name string"),
        crowd,
    )
    assert collect_tuples(matches_df) == sorted(
        (text, name, distance)
        for text, (distance, name) in nearest.items()
        if distance <= 2
    )
