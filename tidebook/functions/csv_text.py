"""Parse CSV text into records and cells, for input Spark's CSV reader cannot handle directly."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

from tidebook.functions.encoding import from_latin_1

# Marks a missing value in the source files. A blank cell is an empty string, not null.
NULL_MARKER = "NA"

_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def split_records(text: Column) -> Column:
    """Split a file's contents into CSV records, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def is_single_record(text: Column) -> Column:
    """Check whether the text is one CSV record, with line breaks only inside quoted cells."""
    return text.rlike(rf"\A{_RECORD_PATTERN}\z")


def cells_of(record: Column) -> Column:
    """Split a Windows-1252 record that was read as ISO-8859-1 into decoded, unquoted cells."""
    terminated_record = concat(from_latin_1(record), lit(","))
    return transform(
        regexp_extract_all(terminated_record, lit(f"({_CELL_PATTERN}),")), _unquote
    )


def parse_cell(cell: Column) -> Column:
    """Parse a cell, mapping ``NA`` to null and a blank or missing cell to ``''``."""
    return nullif(coalesce(cell, lit("")), lit(NULL_MARKER))


def _unquote(cell: Column) -> Column:
    content = substring(cell, 2, length(cell) - 2)
    is_quoted = cell.startswith('"') & cell.endswith('"')
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(cell)
