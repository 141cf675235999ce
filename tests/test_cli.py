"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from tests.rows import (
    create_arrow_table,
    make_change,
    to_csv_bytes,
    make_record,
    collect_tuples,
    write_tables,
)
from tidebook.catalog import QUERIES
from tidebook.cli import main
from tidebook.streaming.monitors import alerts_table


def run_cli(*args):
    main(list(map(str, args)))


def test_build_csv_refresh_and_report_end_to_end(spark, tmp_path, capsys):
    csv_files = {
        tmp_path
        / "export.csv": to_csv_bytes(
            [make_record(), make_record(regulation_id=2, fmp="PLAN B")]
        ),
        tmp_path / "types.csv": b"MANAGEMENT_TYPE,DETAILED\nBAG LIMIT,YES\n",
        tmp_path / "zones.csv": b"ZONE,NEW_ZONE_NAME\nNORTH BANK,AREA 1\n",
    }
    for path, content in csv_files.items():
        path.write_bytes(content)
    history_path = tmp_path / "history"
    changes_path = tmp_path / "edits.parquet"
    insert_event = make_change(
        1, "INSERT", 0, regulation_id=3, management_category="OTHER"
    )
    pq.write_table(
        create_arrow_table([insert_event], "regulation_changes"), changes_path
    )

    run_cli("build-csv", *csv_files, history_path)
    run_cli("refresh", changes_path, write_tables(tmp_path / "data"), history_path)
    run_cli("report", history_path, "--plan", "PLAN A", "--save", tmp_path / "report")
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert collect_tuples(report_df, "management_category", "labels") == [
        ("EFFORT LIMITS", "50%"),
        ("OTHER", "50%"),
    ]
    run_cli(
        "sql",
        history_path,
        "SELECT zone_use || ' x ' || count(*) FROM history GROUP BY zone_use",
    )
    assert "AREA 1 x 3" in capsys.readouterr().out


def test_load_accepts_csv_and_parquet_lookups(spark, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_bytes(to_csv_bytes([make_record()]))
    (tmp_path / "zones.csv").write_bytes(b"ZONE,NEW_ZONE_NAME\nNORTH BANK,AREA 7\n")
    types_path = f"{write_tables(tmp_path / 'data')}/management_types.parquet"
    run_cli(
        "load", tmp_path / "inbox", types_path, tmp_path / "zones.csv", tmp_path / "out"
    )
    run_cli(
        "sql", tmp_path / "out" / "history", "SELECT zone_use || detailed FROM history"
    )
    assert "AREA 7YES" in capsys.readouterr().out


def test_follow_writes_lookup_alerts_from_change_feed(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    changes = create_arrow_table(
        [make_change(1, "INSERT", 0, zone="NOWHERE")], "regulation_changes"
    )
    pq.write_table(changes, tmp_path / "feed" / "edits.parquet")
    run_cli(
        "follow",
        "lookup-alerts",
        tmp_path / "feed",
        write_tables(tmp_path / "data"),
        tmp_path / "alerts",
    )
    assert collect_tuples(
        alerts_table(spark, tmp_path / "alerts").read(), "lookup_key"
    ) == [("NOWHERE",)]


def test_query_accepts_only_supported_options(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", regulations=[make_record(ineffective_date="2/1/2020")]
    )
    run_cli(
        "query",
        "rules_in_force",
        data_dir,
        "--day",
        "2020-01-20",
        "--save",
        tmp_path / "valid",
    )
    assert spark.read.parquet(str(tmp_path / "valid")).count() == 1
    with pytest.raises(SystemExit, match="takes no --plan"):
        run_cli("query", "rules_in_force", data_dir, "--plan", "PLAN A")


def test_lists_all_queries_with_descriptions(capsys):
    run_cli("queries")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)
