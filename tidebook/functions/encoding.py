"""Encode and decode Windows-1252 text without a UDF.

Spark supports this charset only with a legacy config flag. It matches ISO-8859-1 except for
bytes 0x80 to 0x9F, so text is read as ISO-8859-1 and those characters are then translated.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    encode,
    length,
    octet_length,
    translate,
    try_validate_utf8,
    when,
)

LATIN_1 = "ISO-8859-1"

_WINDOWS_1252_CHARS = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
_LATIN_1_CONTROL_CHARS = _WINDOWS_1252_CHARS.encode("cp1252").decode(LATIN_1)

NON_WINDOWS_1252_PATTERN = rf"[^\x00-\x7F\xA0-\xFF{_WINDOWS_1252_CHARS}]"


def is_non_ascii(text: Column) -> Column:
    """Check whether the text contains a character above U+007F."""
    return octet_length(text) > length(text)


def from_latin_1(text: Column) -> Column:
    """Recover Windows-1252 text that was decoded as ISO-8859-1."""
    needs_translation = text.rlike(r"[\x80-\x9F]")
    return when(
        needs_translation, translate(text, _LATIN_1_CONTROL_CHARS, _WINDOWS_1252_CHARS)
    ).otherwise(text)


def to_latin_1(text: Column) -> Column:
    """Translate ``text`` so that encoding it as ISO-8859-1 produces its Windows-1252 bytes."""
    return translate(text, _WINDOWS_1252_CHARS, _LATIN_1_CONTROL_CHARS)


def fix_mojibake(text: Column) -> Column:
    """Repair UTF-8 text misdecoded once as Windows-1252, e.g. ``Â°`` becomes ``°``.

    Text that could not have resulted from this decoding error is returned unchanged.
    """
    original_bytes = when(
        ~text.rlike(NON_WINDOWS_1252_PATTERN), encode(to_latin_1(text), LATIN_1)
    )
    return coalesce(try_validate_utf8(original_bytes.cast("string")), text)
