"""Tests for publishing a history as a named release."""

import pytest

from tests.faults import Stopped, stop_before_writing
from tests.rows import to_csv_bytes, make_record, collect_tuples
from tidebook import load_released, release_history
from tidebook.cli import main


def test_interrupted_release_is_not_visible_and_resumes_with_changed_input(
    spark, tmp_path, capsys
):
    input_dir = tmp_path / "inbox"
    types_path = tmp_path / "types.csv"
    zones_path = tmp_path / "zones.csv"
    input_dir.mkdir()
    (input_dir / "a.csv").write_bytes(
        to_csv_bytes([make_record(sector="ALL"), make_record(management_type="NEW")])
    )
    (input_dir / "faulty.csv").write_bytes(to_csv_bytes([make_record(end_day="TBD")]))
    types_path.write_bytes(b"DETAILED,MANAGEMENT_TYPE\nYES,BAG LIMIT\n")
    zones_path.write_bytes(b"ZONE,NEW_ZONE_NAME\nNORTH BANK,AREA 1\n")

    def run_release():
        summary_df = release_history(
            spark, str(input_dir), str(types_path), str(zones_path), "bay_rules"
        )
        return collect_tuples(summary_df.drop("file_id"))

    assert run_release() == [
        ("accepted", 2, 3, 2, 1, 0, 3),
        ("bad_numbers", 1, 0, 0, 0, 0, 0),
    ]
    (input_dir / "a.csv").write_bytes(to_csv_bytes([]))
    with stop_before_writing("history"), pytest.raises(Stopped):
        run_release()
    assert load_released(spark.newSession(), "bay_rules").count() == 3

    (input_dir / "faulty.csv").write_bytes(
        to_csv_bytes([make_record(zone="ELSEWHERE")])
    )
    assert run_release() == [
        ("accepted", 0, 0, 0, 0, 0, 0),
        ("accepted", 1, 1, 1, 0, 1, 0),
    ]
    main(["sql", "@bay_rules", "SELECT zone FROM history"])
    assert "ELSEWHERE" in capsys.readouterr().out


def test_load_released_rejects_invalid_and_unknown_names(spark):
    with pytest.raises(ValueError, match="a name consists of"):
        load_released(spark, "../elsewhere")
    with pytest.raises(FileNotFoundError):
        load_released(spark, "never_released")
