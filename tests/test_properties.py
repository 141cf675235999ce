"""Property-based tests for the history build, using generated strings and numbers."""

import re
from collections import Counter
from datetime import date

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.rows import create_df, create_history_df, make_record
from tidebook.operators.classify import split_citation
from tidebook.plans.history import derive_columns
from tidebook.schema import SPECIES_COLUMNS

# A Spark job per example is slow, so each example is a whole batch of records.
large_batch_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)


def text_strategy(*tokens):
    return st.lists(st.sampled_from(tokens), max_size=5).map("".join)


def record_batch_strategy(**columns):
    return st.lists(st.fixed_dictionaries(columns), min_size=60, max_size=60).map(
        lambda rows: [make_record(regulation_id=i, **row) for i, row in enumerate(rows)]
    )


DATE_TEXTS = st.builds(
    "{}{}/{}/{}{}".format,
    st.sampled_from(["", "", "  ", "0", "\t", "+"]),
    st.integers(0, 13),
    st.sampled_from(["0", "1", "07", "10", "29", "31", "5 ", "٣"]),
    st.sampled_from(["20", "0001", "1582", "1900", "2024", "9999"]),
    text_strategy("1", "/", " 0:00", "\n", "T"),
)


def reference_parse_date(text):
    try:
        month, day, year = re.match(
            r" *(\d\d?)/(\d\d?)/(\d{4})", text, re.ASCII
        ).groups()
        return date(int(year), int(month), int(day))
    except (AttributeError, ValueError):
        return None


def reference_parse_int(text):
    is_integer = re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII)
    return int(text) if is_integer and -(2**31) <= int(text) < 2**31 else None


@large_batch_settings
@given(
    record_batch_strategy(
        effective_date=DATE_TEXTS,
        species_itis=text_strategy("=", '"', "\t", "0", " "),
        fr_citation=text_strategy(
            "85", "99999", " FR ", " FR ", " A", " B", " ", "-", ".", "\n"
        ),
    )
)
def test_cleaning_matches_python_reference(spark, records):
    rows = derive_columns(create_df(spark, records), split_citation).collect()
    for raw, row in zip(records, rows, strict=True):
        code = raw["species_itis"].replace('="', "").replace('"', "").replace("\t", "")
        citation = re.sub(" [AB]", "", raw["fr_citation"], count=1)
        assert row.effective_date == reference_parse_date(raw["effective_date"])
        assert (row.species_itis, row.fr_citation) == (code or None, citation or None)
        assert row.vol == reference_parse_int(citation.partition(" FR")[0])
        assert row.page == reference_parse_int(citation.rpartition("FR ")[2])


@large_batch_settings
@given(
    record_batch_strategy(
        sector=text_strategy("COMMERCIAL", "É", "7", ".", "-", ", ", "_", "½"),
        management_type=st.none() | text_strategy("REOPENING", " ADJUSTMENT"),
        ineffective_date=st.none() | DATE_TEXTS,
        **dict.fromkeys(SPECIES_COLUMNS, st.sampled_from([None, "", " ", "NAME"])),
        **dict.fromkeys(
            ("end_day", "end_month", "end_year"), st.integers(-(2**31), 2**31 - 1)
        ),
    )
)
def test_one_row_per_sector_and_species_column_with_non_null_flags(spark, records):
    rows = create_history_df(spark, records).collect()
    expected = Counter(
        (raw["regulation_id"], sector, column.upper())
        for raw in records
        for sector in (re.split("[-, _½]+", raw["sector"]) if raw["sector"] else [None])
        for column in SPECIES_COLUMNS
        if raw[column]
    )
    assert (
        Counter((row.regulation_id, row.sector_use, row.spp_type) for row in rows)
        == expected
    )
    for row in rows:
        assert {row.adjustment, row.reg_removed, row.general, row.complex} <= {0, 1}
