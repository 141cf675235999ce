"""Helpers for building small test corpora. All texts, languages and hosts are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql.functions import create_map, lit

from tests.rows import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": ["ta", "ki", "mo", "nu", "ha", "ra"],
    "bb": ["sch", "ein", "ung", "ber", "ß", "ö"],
    "cc": ["да", "но", "ве", "ли", "ко", "ст"],
}

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row",
    "key",
    "count",
    "draw",
    "data",
    "place",
    "cell",
    "start",
    "id",
    "a.b",
)


def generate_text(seed: int, num_words: int = 60, lang: str = "aa") -> str:
    """Generate random sentences in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        + rng.choice("     .")
        for _ in range(num_words)
    ).replace("  ", " ")


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty and very long texts, null and shared ids, and duplicates."""
    duplicate_row = (7, generate_text(7, 120), "aa", "web")
    return [
        (1, None, None, None),
        (2, "", "aa", "web"),
        (3, " \t\r\n", "aa", ""),
        (4, generate_text(4, 60_000), "aa", "books"),
        (5, "ÉCOLE Straße\u00a0湾 🐟\x00", None, "web"),
        (None, generate_text(6), "aa", None),
        duplicate_row,
        duplicate_row,
        (8, generate_text(8, lang="bb"), "bb", "web"),
        (8, generate_text(9, lang="cc"), "cc", "web"),
        (-(2**63), "12 + 34", "aa", "web"),
    ]


def create_documents_df(spark, rows):
    return create_df(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df, *extra_names: str):
    """Add columns whose names collide with internal or output columns, plus a map column."""
    extra_cols = {
        name: lit(f"own {name}") for name in (*INTERNAL_COLUMN_NAMES, *extra_names)
    }
    return df.withColumns(extra_cols | {"tags": create_map(lit("k"), lit(1))})


def assert_extra_columns_preserved(row) -> None:
    assert [row[name] for name in INTERNAL_COLUMN_NAMES] == [
        f"own {name}" for name in INTERNAL_COLUMN_NAMES
    ]
    assert row.tags == {"k": 1}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def min_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def row_counts(rows, *columns) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)
