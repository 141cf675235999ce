"""Language identification with a byte-level CNN trained on the corpus itself.

Training collects a bounded sample of snippets to the driver. Inference scores every window of each
text without a shuffle and uses only the text column.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, explode_outer, expr, lit

from tidebook.llm.batches import flatten_to_bytes, set_default_arrow_batch_size
from tidebook.llm.byte_network import WINDOW_BYTES, ByteNetwork
from tidebook.llm.columns import named, null_to_empty, uniform, encode_utf8
from tidebook.llm.rows import bounded_sample, pack_rows, unpack_rows
from tidebook.operators.joins import join_lookup
from tidebook.sources.scratch import materialize

UNDETERMINED = "und"

_SNIPPETS_PER_DOCUMENT = 8


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their classifier. ``network`` is None if there was no training data."""

    languages: tuple[str, ...]
    network: ByteNetwork | None


def fit_language_model(
    documents: DataFrame,
    max_documents: int = 8000,
    steps: int = 600,
    filters_per_width: int = 16,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train on a sample of at most ``max_documents`` rows, roughly balanced across languages.

    Each document contributes eight windows at random offsets, or at most one kilobyte. Rows with
    no label or no letters are skipped. For dozens of languages, increase ``max_documents``,
    ``steps`` and ``filters_per_width``.
    """
    text = named(text_column)
    label = named(label_column).cast("string")
    labelled = documents.filter(label.isNotNull())
    label_counts = materialize(
        labelled.groupBy(label.alias("label")).count(), "languages"
    )
    random_value = uniform(lit(seed), named(id_column), text)
    candidates = labelled.filter(_has_letter(text)).select(
        label.alias("label"),
        random_value.alias("draw"),
        encode_utf8(text).alias("data"),
    )
    snippets = expr(
        f"""transform(sequence(1, {_SNIPPETS_PER_DOCUMENT}), number -> substr(
            data,
            1 + pmod(xxhash64(draw, number), greatest(length(data) - {WINDOW_BYTES} + 1, 1)),
            {WINDOW_BYTES}))"""
    )
    with_snippets = candidates.select("label", "draw", snippets.alias("snippets"))
    with_counts = join_lookup(with_snippets, label_counts, "label", ["draw"], "inner")
    sample_fraction = _compute_language_quota(label_counts, max_documents) / col(
        "count"
    )
    sample = bounded_sample(with_counts, max_documents, col("draw"), sample_fraction)
    sample = sample.select(
        "label", explode_outer("snippets").alias("snippet")
    ).toArrow()
    if not len(sample):
        return LanguageModel((), None)

    sample = sample.sort_by([("label", "ascending"), ("snippet", "ascending")])
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    network = ByteNetwork(len(languages), filters_per_width, seed)
    network.fit(
        *flatten_to_bytes(sample["snippet"].combine_chunks()), labels, steps, seed
    )
    return LanguageModel(tuple(languages), network)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the approximate fraction of the text in that language.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the
    model is untrained. Each row is classified independently.
    """
    return unpack_rows(
        _predict_languages(documents, model, text_column), "lang_pred", "score"
    )


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose text contains a letter and scores at least ``min_score`` for one language.

    Rows are returned unchanged. The score threshold is skipped if the model is untrained.
    """
    candidates = documents.filter(_has_letter(named(text_column)))
    if model.network is None:
        return candidates
    return unpack_rows(
        _predict_languages(candidates, model, text_column).filter(
            col("score") >= min_score
        )
    )


def _compute_language_quota(label_counts: DataFrame, total: int) -> float:
    """Compute the per-language cap that yields ``total`` rows, taking smaller languages in full."""
    counts = sorted(
        row["count"] for row in label_counts.orderBy(desc("count")).take(total)
    )
    prefix_sums = enumerate(accumulate(counts[:-1], initial=0))
    return max(
        (total - allocated) / max(len(counts) - i, 1) for i, allocated in prefix_sums
    )


def _has_letter(text: Column) -> Column:
    return null_to_empty(text).rlike(r"\p{L}")


def _predict_languages(
    documents: DataFrame, model: LanguageModel, text_column: str
) -> DataFrame:
    if model.network is None:
        return pack_rows(documents, lang_pred=lit(UNDETERMINED), score=lit(0.0))

    @arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        probabilities = model.network.classify_texts(*flatten_to_bytes(texts))
        languages = pa.array(model.languages).take(probabilities.argmax(axis=1))
        scores = probabilities.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays([languages, scores], ["language", "score"])

    set_default_arrow_batch_size(documents.sparkSession)
    text = named(text_column)
    return pack_rows(
        documents, best=predict(encode_utf8(text)), has_letter=_has_letter(text)
    ).selectExpr(
        "row",
        f"if(has_letter, best.language, '{UNDETERMINED}') AS lang_pred",
        "if(has_letter, best.score, 0D) AS score",
    )
