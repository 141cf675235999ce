"""Assign run ids to jobs that write multiple tables, so that interrupted runs can resume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64

from tidebook.operators.compose import union_by_name
from tidebook.sources.filesystem import Location
from tidebook.sources.table import Table


def begin_run(output: str, last_table: str, *inputs: DataFrame) -> int:
    """Return the run id for a job that writes under ``output`` and ends with ``last_table``.

    Each run writes a marker file whose name records the job and a fingerprint of ``inputs``, the
    DataFrames describing its input. The latest run resumes only if it is incomplete and both match.
    """
    spark = inputs[0].sparkSession
    run_key = f"{last_table}-{_fingerprint(inputs)}"
    run_id = Table(spark, f"{output}/{last_table}").next_number()
    if markers := Location(spark, f"{output}/runs").children():
        latest_id, _, latest_key = max(markers).rpartition("/")[2].partition("-")
        if latest_key == run_key and run_id <= int(latest_id):
            return int(latest_id)
        run_id = max(run_id, int(latest_id) + 1)
    Location(spark, f"{output}/runs/{run_id:08d}-{run_key}").write_text("")
    return run_id


def _fingerprint(inputs: tuple[DataFrame, ...]) -> str:
    hashes = union_by_name(
        df.select(xxhash64(lit(i), to_json(struct("*"))).alias("hash"))
        for i, df in enumerate(inputs)
    )
    (total,) = hashes.agg(F.sum(col("hash").cast("decimal(20, 0)"))).first()
    return f"{int(total or 0) % 2**64:016x}"
