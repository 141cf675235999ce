"""Exact deduplication using content-defined chunking, implemented entirely in Spark SQL.

Each text is split at content-defined boundaries, and identical chunks share an id. A document's
*signature* (the ``recipe`` column) is its ordered list of chunk ids. Each task's distinct chunks
are shuffled once to check for hash collisions. After that only signatures are shuffled, so no
shuffled row is larger than a chunk or a signature, regardless of document length.

Texts are considered equal if they differ only in the type and length of their whitespace runs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    arrays_zip,
    col,
    collect_set,
    count,
    expr,
    flatten,
    get,
    inline,
    isnull,
    least,
    lit,
    map_from_entries,
    md5,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tidebook.llm.columns import bind, named, collapse_whitespace
from tidebook.llm.copies import assign_canonical_keys, keep_canonical_rows
from tidebook.llm.rows import document_key
from tidebook.operators.joins import join_lookup
from tidebook.sources.scratch import materialize

# Candidate chunk boundaries: the end of a sentence, or after 256 characters without one.
_PIECE_PATTERN = r"(?s)[^.!?。]{0,255}."
_MAX_PIECES_PER_CHUNK = 256


def _md5(chunk: Column) -> Column:
    return unhex(md5(chunk))


def find_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_bytes: int = 2048,
    digest: Callable[[Column], Column] = _md5,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    The smallest id in each duplicate group is kept, with nulls last. Null text is treated as
    empty. Repeated rows are each counted and get the same result. Other columns are ignored.
    ``digest`` hashes a chunk to a fixed-length binary id; collisions are resolved, so the result
    does not depend on the hash function.
    """
    return _group_by_chunk_signature(
        documents, id_column, text_column, chunk_bytes, digest
    ).select(
        col("key.id").alias(id_column),
        col("keeper.id").alias("keep_id"),
        "group_size",
        (col("key") == col("keeper")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_bytes: int = 2048,
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, unchanged. Repeated rows appear once."""
    members = _group_by_chunk_signature(
        documents, id_column, text_column, chunk_bytes, _md5
    )
    return keep_canonical_rows(documents, document_key(id_column, text_column), members)


def split_into_chunks(text: Column, chunk_bytes: int) -> Column:
    """Split the text into an array of content-defined chunks averaging ``chunk_bytes`` bytes.

    A piece ends a chunk if its hash modulo ``chunk_bytes`` is less than its byte length, so an
    edit only affects nearby boundaries.
    """

    def build_chunks(pieces: Column) -> Column:
        def get_boundary(piece: Column, index: Column) -> Column:
            is_boundary = pmod(xxhash64(piece), lit(chunk_bytes)) < octet_length(piece)
            return when(is_boundary | (index + 1 == size(pieces)), index + 1)

        def concat_pieces(start: Column, end: Column) -> Column:
            max_pieces = lit(_MAX_PIECES_PER_CHUNK)
            return transform(
                sequence(start, end - 1, max_pieces),
                lambda i: array_join(
                    F.slice(pieces, i + 1, least(end - i, max_pieces)), ""
                ),
            )

        return bind(
            array_compact(transform(pieces, get_boundary)),
            lambda ends: flatten(
                transform(
                    ends,
                    lambda end, i: concat_pieces(zeroifnull(get(ends, i - 1)), end),
                )
            ),
        )

    return bind(regexp_extract_all(text, lit(_PIECE_PATTERN), 0), build_chunks)


def _group_by_chunk_signature(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    chunk_bytes: int,
    digest: Callable[[Column], Column],
) -> DataFrame:
    texts = documents.select(
        document_key(id_column, text_column).alias("key"),
        collapse_whitespace(named(text_column)).alias("text"),
    )
    chunks = split_into_chunks(col("text"), chunk_bytes)
    chunked = texts.select(
        "key", sha2("text", 256).alias("text_sha256"), chunks.alias("chunks")
    )
    signatures, collisions = _detect_hash_collisions(
        chunked.withColumn("recipe", transform("chunks", digest))
    )
    if not collisions.isEmpty():
        occurrences = texts.select("key", posexplode(chunks).alias("position", "chunk"))
        signatures = _resolve_hash_collisions(signatures, occurrences, collisions)
    return assign_canonical_keys(signatures, "recipe")


def _detect_hash_collisions(chunked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the document signatures and each colliding ``digest`` with its chunk ``variants``.

    Each signature is shuffled alongside the chunks as an extra row with a null digest, so the
    texts are scanned and chunked only once.
    """
    chunks = arrays_zip(col("recipe").alias("digest"), col("chunks").alias("chunk"))
    document = when(isnull("digest"), struct("key", "text_sha256", "recipe"))
    entries = chunked.select("*", inline(array_append(chunks, None))).select(
        "digest", "chunk", document.alias("document")
    )
    aggregated = entries.groupBy("digest", "document").agg(
        sort_array(collect_set("chunk")).alias("variants"), count("*").alias("uses")
    )
    combined = materialize(
        aggregated.filter("digest IS NULL OR size(variants) > 1"), "recipes"
    )
    signatures = combined.filter("digest IS NULL")
    collisions = combined.filter("digest IS NOT NULL")
    return (
        signatures.selectExpr("inline(array_repeat(document, int(uses)))"),
        collisions,
    )


def _resolve_hash_collisions(
    signatures: DataFrame, occurrences: DataFrame, collisions: DataFrame
) -> DataFrame:
    """Disambiguate signatures by appending the chunk's variant index to each colliding digest."""
    variants = collisions.selectExpr(
        "digest", "posexplode(variants) AS (variant, chunk)"
    )
    reassigned = variants.selectExpr(
        "chunk", "digest || binary(string(variant)) AS identifier"
    )
    reassigned = materialize(reassigned, "reassigned-chunks")
    affected = join_lookup(
        occurrences, reassigned, "chunk", ["key", "position"], "inner"
    )
    ids_by_position = map_from_entries(
        collect_set(struct("position", F.hex("identifier")))
    )
    corrections = affected.groupBy("key").agg(ids_by_position.alias("changes"))
    signature = expr(
        "transform(recipe, (given, at) -> coalesce(unhex(changes[at]), given))"
    )
    corrected = signatures.join(corrections, "key", "left").withColumn(
        "recipe", signature
    )
    return materialize(corrected.drop("changes"), "recipes")
