"""Column names, types and keys shared across jobs."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

# Snapshot date of the current export, and the default cutoff date for analyses.
EXPORT_DATE = date(2024, 12, 16)

# Columns required in every export, in their usual order.
REQUIRED_COLUMNS = (
    "regulation_id",
    "fmp",
    "sector",
    "management_category",
    "management_type",
    "management_status",
    "value",
    "fr_citation",
    "zone",
    "species_itis",
    "common_name",
    "species_aggregate",
    "species_group",
    "effective_date",
    "ineffective_date",
    "start_day",
    "start_month",
    "start_year",
    "end_day",
    "end_month",
    "end_year",
    "start_time",
    "end_time",
    "start_day_of_week",
    "end_day_of_week",
)
RECORD_COLUMNS = (*REQUIRED_COLUMNS, "value_units", "notes")
CONTENT_COLUMNS = tuple(name for name in RECORD_COLUMNS if name != "regulation_id")
DOWNLOAD_COLUMNS = (*RECORD_COLUMNS, "entry_desk")
SPECIES_COLUMNS = ("common_name", "species_aggregate", "species_group")

# Columns with enough distinct values to avoid skew when ids are null or duplicated.
HIGH_CARDINALITY_COLUMNS = ("fr_citation", "effective_date", "zone", "common_name")

# Integer columns of the export. All others, including dates, arrive as strings.
NUMERIC_COLUMN_TYPES = {
    "regulation_id": "bigint",
    "start_day": "int",
    "start_month": "int",
    "start_year": "int",
    "end_day": "int",
    "end_month": "int",
    "end_year": "int",
}

# Columns that the history build adds to an export, in output order.
DERIVED_COLUMNS = (
    "sector_use",
    "detailed",
    "o_common_name",
    "o_species_aggregate",
    "o_species_group",
    "spp_type",
    "spp_name",
    "zone_use",
    "vol",
    "page",
    "adjustment",
    "management_type_use",
    "management_status_use",
    "status_type",
    "reg_removed",
    "general",
    "complex",
    "start_date",
    "start_day_use",
    "start_time_use",
    "start_day_of_week_use",
    "end_date",
    "end_day_use",
    "end_month_use",
    "end_year_use",
    "end_time_use",
    "end_day_of_week_use",
)

# A fishery is keyed by plan, sector, species and zone; a series is one management type within it.
FISHERY_KEYS = ("fmp", "sector_use", "spp_type", "spp_name", "zone_use")
SERIES_KEYS = (*FISHERY_KEYS, "management_type_use")

# Grouping keys of the category report: a panel is one pie chart, with a slice per category.
PANEL_KEYS = ("fmp", "sector_use")
SLICE_KEYS = (*PANEL_KEYS, "management_category")

# Columns that determine which slices a raw record is counted in.
COUNTED_COLUMNS = (
    "regulation_id",
    "fmp",
    "sector",
    "management_category",
    *SPECIES_COLUMNS,
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source_name: str, missing: list[str]):
        super().__init__(f"{source_name} lacks required columns: {', '.join(missing)}")
        self.missing = missing


def require_columns(
    df: DataFrame,
    columns: Iterable[str] = REQUIRED_COLUMNS,
    source_name: str = "the export",
) -> DataFrame:
    """Return ``df`` with lowercase column names, or raise an error listing all missing columns."""
    present = [name.lower() for name in df.columns]
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(source_name, missing)
    return df if present == df.columns else df.toDF(*present)


def record_schema(columns: Iterable[str] = RECORD_COLUMNS) -> str:
    """Return the DDL schema string for the given raw export columns."""
    return ", ".join(
        f"{name} {NUMERIC_COLUMN_TYPES.get(name, 'string')}" for name in columns
    )


# The export is omitted: it may have extra columns, so its schema is inferred from its files.
TABLE_SCHEMAS = {
    "management_types": "management_type string, management_category string, detailed string",
    "zone_names": "zone string, new_zone_name string",
    "zone_classes": "zone_use string, zone_class string",
    "plan_wide_zones": "fmp string, zone_use string",
    "species_memberships": (
        "fmp string, spp_type string, spp_name string, common_name string, "
        "member_from date, member_to date"
    ),
    "zone_fixes": "fix_id bigint, regulation_id bigint, zone string, filed_at timestamp_ntz",
    "export_files": "file_id bigint, file_name string, exported_at timestamp_ntz, content binary",
    "regulation_changes": (
        "change_id bigint, op string, changed_at timestamp_ntz, received_at timestamp_ntz, "
        + record_schema()
    ),
}
