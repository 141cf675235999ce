"""Predict management categories from free-text notes.

The model is naive Bayes over hashed words. It is fitted in one pass, its size does not depend on
the number of notes, and scoring requires no shuffle.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    RegexTokenizer,
    StringIndexerModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    pmod,
    upper,
    xxhash64,
    zeroifnull,
)

from tidebook.functions.logic import all_not_null
from tidebook.operators.cleaning import blanks_to_null
from tidebook.sources.table import Table

HOLDOUT_FRACTION = 0.2

_SPLIT_BUCKETS = 1024

# The model is sent to every task and has one weight per category and hashed feature. With many
# categories, the number of features is reduced to keep the weights within 32 MiB.
_NUM_WORD_FEATURES = 1 << 14
_MAX_MODEL_WEIGHTS = 1 << 22

# Most hashed features never occur, so add-one smoothing would overwhelm rare categories.
_SMOOTHING = 0.02


def select_records_with_notes(records: DataFrame) -> DataFrame:
    """Select records with notes, along with their uppercased ``given_category``, if any."""
    with_notes = blanks_to_null(records).filter(all_not_null("notes"))
    return with_notes.select(
        "regulation_id", "notes", upper("management_category").alias("given_category")
    )


def assign_holdout_split(
    examples: DataFrame, fraction: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Mark about ``fraction`` of labelled rows as ``held_out``, keeping duplicate notes together.

    Notes are hashed into a fixed number of buckets, which are selected greedily if they fit the
    target size. This prevents very frequent boilerplate notes from skewing the split.
    """
    bucket = pmod(xxhash64("notes"), _SPLIT_BUCKETS)
    bucket_sizes = sorted(
        examples.filter(_is_labelled()).groupBy(bucket).count().collect()
    )
    remaining = round(fraction * sum(size for _, size in bucket_sizes))
    holdout_buckets = []
    for bucket_id, size in bucket_sizes:
        if size <= remaining:
            holdout_buckets.append(bucket_id)
            remaining -= size
    return examples.withColumn(
        "held_out", _is_labelled() & bucket.isin(holdout_buckets)
    )


def train_model(examples: DataFrame) -> PipelineModel | None:
    """Fit the model on labelled rows outside the holdout set; return None if there are none."""
    training = examples.filter(_is_labelled() & ~col("held_out"))
    labels = sorted(
        label for (label,) in training.select("given_category").distinct().collect()
    )
    if not labels:
        return None
    num_features = min(_NUM_WORD_FEATURES, max(1, _MAX_MODEL_WEIGHTS // len(labels)))
    indexer = StringIndexerModel.from_labels(labels, "given_category", "label")
    stages = [
        RegexTokenizer(inputCol="notes", outputCol="words", pattern=r"[^\p{L}\p{Nd}]+"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING),
        IndexToString(
            inputCol="prediction", outputCol="suggested_category", labels=labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(training))


def score_notes(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the ``suggested_category`` for each row's notes and the model's ``confidence`` in it.

    If ``model`` is None, the category is null and the confidence is 0.
    """
    if model is None:
        return examples.selectExpr(
            "*", "string(NULL) AS suggested_category", "0D AS confidence"
        )
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    return model.transform(examples).select(
        *examples.columns, "suggested_category", confidence
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy and the majority-class baseline on the holdout set."""
    label_counts = (
        predictions.filter("held_out")
        .groupBy("given_category")
        .agg(
            count("*").alias("n"),
            count_if(col("suggested_category") == col("given_category")).alias(
                "n_right"
            ),
        )
    )
    return label_counts.agg(
        zeroifnull(F.sum("n")).alias("n_held_out"),
        (F.sum("n_right") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("commonest_share"),
    )


def run_training(records: DataFrame, output: str) -> DataFrame:
    """Train the model and save it with its ``suggestions`` and ``accuracy`` under ``output``."""
    spark = records.sparkSession
    examples = assign_holdout_split(select_records_with_notes(records))
    model = train_model(examples)
    if model:
        model.save(f"{output}/models/{model.uid}")
    suggestions = Table(spark, f"{output}/suggestions").replace(
        score_notes(examples, model)
    )
    model_name = lit(model and model.uid).cast("string")
    accuracy = compute_holdout_accuracy(suggestions).withColumn("model", model_name)
    Table(spark, f"{output}/accuracy").replace(accuracy)
    return suggestions


def score_export(records: DataFrame, output: str) -> DataFrame:
    """Predict categories for a new export using the latest model saved under ``output``."""
    latest_run = Table(records.sparkSession, f"{output}/accuracy").read().first()
    model = latest_run.model and PipelineModel.load(
        f"{output}/models/{latest_run.model}"
    )
    return score_notes(select_records_with_notes(records), model)


def _is_labelled() -> Column:
    return isnotnull("given_category")
