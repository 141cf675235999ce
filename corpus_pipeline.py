"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the full output of the previous stage. All but the last preserve their input
columns, including extra ones, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from tidebook.llm.bpe import encode_texts
from tidebook.llm.bpe_model import load_vocabulary
from tidebook.llm.exact_dedup import drop_exact_duplicates
from tidebook.llm.language import fit_language_model, filter_by_language_score
from tidebook.llm.mixing import mix_sources
from tidebook.llm.queries import training_mixture
from tidebook.llm.simhash import drop_near_duplicates
from tidebook.operators.sizing import repartition_if_small
from tidebook.sources.inputs import table_path
from tidebook.sources.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mostly in one known language."""
    return filter_by_language_score(
        repartition_if_small(docs), fit_language_model(docs)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their id."""
    return mix_sources(docs, training_mixture())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and the SHA-256 of the decoded text."""
    passthrough_cols = ("doc_id", "lang", "source")
    return encode_texts(
        repartition_if_small(docs), load_vocabulary(), passthrough_cols, decode=True
    ).select(
        *passthrough_cols,
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing between stages."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
