"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    regexp_extract,
    sha2,
)

from tidebook.llm import neighbours
from tidebook.llm.bpe import encode_texts
from tidebook.llm.bpe_model import load_vocabulary
from tidebook.llm.columns import encode_utf8
from tidebook.llm.exact_dedup import find_exact_duplicates
from tidebook.llm.language import fit_language_model, identify_languages
from tidebook.llm.licenses import scan_licenses
from tidebook.llm.mixing import Mixture, cyclic_weights, plan_mix
from tidebook.llm.repeats import remove_repeats
from tidebook.llm.reputation import fit_reputation, classify_urls
from tidebook.llm.sharding import shard_rows
from tidebook.llm.simhash import find_near_duplicates
from tidebook.llm.urls import UrlRule, extract_path
from tidebook.operators.joins import join_lookup
from tidebook.operators.sizing import repartition_if_small
from tidebook.sources.inputs import table_path

NUM_SHARDS = 8

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

NUM_NEIGHBOURS = 10


def training_mixture() -> Mixture:
    """Return a mixture with cyclic weights 5, 2, 1, sized at 150% of the corpus (max 2 epochs)."""
    return Mixture(cyclic_weights((5, 2, 1)), volume=1.5, max_epochs=2)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its text size and checksum after the shuffle."""
    text = encode_utf8(col("text"))
    documents = _read_table(spark, data_dir, "documents", "doc_id", "text")
    return shard_rows(documents, NUM_SHARDS, ["doc_id"]).select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rules, falling back to host reputation.

    Pages are joined to labels on the document id at the end of the URL path. A page is labelled
    bad if that document is toxic or low quality.
    """
    pages = _read_table(spark, data_dir, "pages", "page_id", "url")
    labels = _read_table(spark, data_dir, "labels", "doc_id", "quality", "toxic")
    doc_id = regexp_extract(
        extract_path(col("url")), r"/([0-9]+)[^/0-9]*/?$", 1
    ).try_cast("long")
    pages_with_doc_id = pages.withColumn("doc_id", doc_id)
    labelled = join_lookup(pages_with_doc_id, labels, "doc_id", ["page_id"], "inner")
    reputation = fit_reputation(
        labelled.withColumn("bad", expr("quality = 0 OR toxic = 1"))
    )
    return classify_urls(pages, reputation, URL_RULES).drop("url")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster.

    Clusters are connected components, linking fingerprints within a Hamming distance of 3.
    """
    return find_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats on repeated spans of 400+ bytes and a digest of the remainder."""
    size = length(encode_utf8(col("text"))).cast("long")
    return remove_repeats(_read_documents(spark, data_dir), min_bytes=400).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_texts(
        _read_documents(spark, data_dir), load_vocabulary(tokenizer), decode=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbours for each embedding whose id is divisible by 100."""
    vectors = _read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    index = neighbours.build_index(vectors)
    queries = vectors.filter("vec_id % 100 = 0")
    probes = neighbours.tune_probes(index, queries, NUM_NEIGHBOURS)
    results = neighbours.search(index, queries, NUM_NEIGHBOURS, probes)
    return results.withColumnsRenamed({"neighbour_id": "vec_id", "distance": "score"})


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    return plan_mix(
        _read_documents(spark, data_dir, "source"), training_mixture()
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top licence and its passage, plus all licences with Dice scores."""
    return scan_licenses(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "license",
        "dice",
        "get(matches, 0).passage AS passage",
        "size(matches) AS n_licenses",
        "transform(matches, m -> struct(m.license AS license, m.dice AS dice)) AS licenses",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    train_df = _read_table(
        spark, data_dir, "documents", "doc_id", "text", "lang"
    ).filter(~held_out)
    predictions = identify_languages(
        _read_documents(spark, data_dir), fit_language_model(train_df)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _read_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return repartition_if_small(
        _read_table(spark, data_dir, "documents", "doc_id", "text", *more)
    )
