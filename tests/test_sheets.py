"""Tests for the export and lookup table CSV readers."""

import csv
import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tests.rows import to_csv_bytes, create_df, make_record, collect_tuples
from tidebook.functions.encoding import fix_mojibake
from tidebook.schema import RECORD_COLUMNS, MissingColumnsError
from tidebook.sources.sheets import read_regulations, read_type_lookup, read_zone_lookup


@pytest.fixture
def sheet(tmp_path):
    def write(content: bytes, name: str = "sheet.csv") -> str:
        (tmp_path / name).write_bytes(content)
        return str(tmp_path)

    return write


@pytest.mark.parametrize("multiline", [True, False])
def test_export_round_trips_through_csv(spark, sheet, multiline):
    cp1252_chars = bytes(range(32, 256)).decode("cp1252", errors="ignore")
    records = [
        make_record(species_itis='="0123"', notes=cp1252_chars, extra=" two  spaces "),
        make_record(
            regulation_id=None, species_itis="\t77", zone=None, notes="back\\", extra=""
        ),
        make_record(
            start_day=31, notes="two\nlines" if multiline else "#1", extra=None
        ),
    ]
    path = sheet(to_csv_bytes(records, sorted([*RECORD_COLUMNS, "extra"])))
    assert [
        row.asDict() for row in read_regulations(spark, path, multiline).collect()
    ] == records


@pytest.mark.parametrize(
    "dialect", [{}, {"lineterminator": "\n", "quoting": csv.QUOTE_ALL}]
)
def test_multiline_file_is_split_across_tasks(spark, configure, sheet, dialect):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(1)
    texts = [
        "".join(rng.choices('""\r\n\n,é€x', k=rng.randrange(9))) for _ in range(500)
    ]
    texts[250] = 'longer than "several" splits\r\n\r\n' * 500
    records = [
        make_record(regulation_id=i, zone=text, notes=text[::-1])
        for i, text in enumerate(texts)
    ]
    df = read_regulations(
        spark, sheet(b"\n" + to_csv_bytes(records, **dialect) + b"\r\n")
    )
    rows_with_partition = sorted(
        df.selectExpr("struct(*)", "spark_partition_id()").collect()
    )
    assert [row.asDict() for row, _ in rows_with_partition] == records
    assert (
        max(Counter(partition_id for _, partition_id in rows_with_partition).values())
        < len(records) / 4
    )


def test_unescaped_quote_or_header_mismatch_raises(spark, sheet):
    valid_csv = to_csv_bytes([make_record(zone="30 LINE")] * 2)
    with pytest.raises(PySparkException, match="quote is out of place"):
        read_regulations(spark, sheet(valid_csv.replace(b"30", b'30"'))).collect()
    sheet(valid_csv)
    with pytest.raises(PySparkException, match="header does not conform"):
        read_regulations(
            spark, sheet(to_csv_bytes([], RECORD_COLUMNS[::-1]), "other.csv")
        ).collect()


def test_empty_integer_is_null_and_non_numeric_value_raises(spark, sheet):
    assert (
        read_regulations(spark, sheet(to_csv_bytes([make_record(end_day="")])))
        .first()
        .end_day
        is None
    )
    with pytest.raises(PySparkException, match="end_month is not a whole number: MAY"):
        read_regulations(
            spark, sheet(to_csv_bytes([make_record(end_month="MAY")]))
        ).collect()


def test_lookup_files_with_mismatched_headers_raise(spark, sheet):
    sheet(b"ZONE,NEW_ZONE_NAME\nA,B\n", "one.csv")
    with pytest.raises(Exception, match="header does not conform"):
        read_zone_lookup(
            spark, sheet(b"NEW_ZONE_NAME,ZONE\nC,D\n", "two.csv")
        ).collect()


def test_zone_lookup_distinguishes_empty_string_from_null(spark, sheet):
    path = sheet(
        b'FMP,NEW_ZONE_NAME,ZONE\r\nx,,A\r\nx,NA,B\r\nx,"",\r\nx,"30"" LINE, \xb0",NA\r\n'
    )
    assert collect_tuples(read_zone_lookup(spark, path)) == [
        (None, '30" LINE, °'),
        ("", ""),
        ("A", ""),
        ("B", None),
    ]


def test_type_lookup_drops_category_and_is_rejected_as_zone_lookup(spark, sheet):
    path = sheet(
        b'MANAGEMENT_CATEGORY,MANAGEMENT_TYPE,DETAILED\nGear,"HOOKS, BARBLESS",NO\n'
    )
    assert collect_tuples(read_type_lookup(spark, path)) == [("HOOKS, BARBLESS", "NO")]
    with pytest.raises(MissingColumnsError, match="zone, new_zone_name"):
        read_zone_lookup(spark, path)


def test_fix_mojibake_repairs_one_layer_and_preserves_other_text(spark):
    # The mojibake examples are synthetic test data.
    def to_mojibake(text):
        return text.encode().decode("cp1252")

    valid_texts = ["45°", "A – B", "CÔTE", "€", "湾", "🐟", "plain", ""]
    cases = [(text, text) for text in valid_texts]
    cases += [(to_mojibake(text), text) for text in valid_texts if text != "🐟"]
    cases += [
        (to_mojibake(to_mojibake("°")), "Â°"),
        ("Â° 湾", "Â° 湾"),
        ("Â° é", "Â° é"),
        (None, None),
    ]
    df = create_df(spark, cases, "given string, wanted string")
    for row in df.withColumn("got", fix_mojibake(df.given)).collect():
        assert row.got == row.wanted
