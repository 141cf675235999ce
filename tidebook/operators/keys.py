"""A compact representation for composite keys made of string columns.

Jobs that repeatedly sort by such a key spend most of their time comparing and copying strings.
A packed key is a hash followed by a struct of the columns. The hash decides nearly every
comparison, and the struct is copied as one block. The struct also keeps the key exact on hash
collisions and makes equality null-safe. Use ``select("key.*")`` to unpack the columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, xxhash64

KEY_COLUMNS = ("key_hash", "key")


def pack_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the given columns with the two ``KEY_COLUMNS``: their hash and a struct of them."""
    packed = df.withColumns({"key_hash": xxhash64(*columns), "key": struct(*columns)})
    return packed.drop(*columns)
