"""Predict download failures with logistic regression on the media URL, media type and category."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    regexp_extract,
    try_divide,
)

from postmill.folders import Folder
from postmill.intermediate import checkpoint_to_storage
from postmill.models.features import build_hashing_tf, is_holdout, categorical_term
from postmill.models.storage import load_model, save_model
from postmill.operators.ordered import order_within_keys, sum_before

N_FEATURES = 2**12


def split(store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split posts with a known download outcome into training and holdout sets."""
    labelled = store.where(col("downloaded").isin(0, 1))
    return labelled.where(~is_holdout()), labelled.where(is_holdout())


def train(posts: DataFrame, folder: Folder) -> None:
    """Fit and save the model, merging duplicate examples into weighted rows for fast iterations."""
    examples = checkpoint_to_storage(
        posts.groupBy(
            _feature_terms().alias("terms"),
            _is_download_failed().cast("double").alias("label"),
        ).count()
    )
    n_posts = examples.agg(F.sum("count")).first()[0]
    if not n_posts:
        return
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / n_posts,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    save_model(
        Pipeline(stages=[build_hashing_tf(N_FEATURES), regression]).fit(examples),
        folder,
    )


def predict(posts: DataFrame, folder: Folder) -> DataFrame:
    """Return each post's actual outcome and its failure probability under the saved model."""
    model = load_model(folder)
    if model is None:
        probability = lit(None).cast("double")
    else:
        posts = model.transform(posts.withColumn("terms", _feature_terms()))
        probability = vector_to_array("probability")[1]
    return posts.select(
        "unique_id",
        _is_download_failed().alias("failed"),
        probability.alias("failure_probability"),
    )


def evaluate(store: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute exact ROC AUC, mean predicted probability, and holdout and training failure rates."""
    training, _ = split(store)
    probability = col("failure_probability")
    n_failed = col("n_failed")
    n_success = col("n_fine")
    histogram = predictions.groupBy(probability).agg(
        count_if("failed").alias("n_failed"), count_if(~col("failed")).alias("n_fine")
    )
    ranked = order_within_keys(histogram, [], ["failure_probability"])
    concordant_pairs = F.sum(n_failed * (col("n_fine_below") + n_success / 2))
    n_posts = F.sum(n_failed + n_success)
    return (
        ranked.with_running(n_fine_below=sum_before(n_success))
        .df.agg(
            coalesce(n_posts, lit(0)).alias("n_held_out"),
            try_divide(
                concordant_pairs, F.sum(n_failed) * 1.0 * F.sum(n_success)
            ).alias("roc_area"),
            (F.sum(probability * (n_failed + n_success)) / n_posts).alias(
                "mean_probability"
            ),
            (F.sum(n_failed) / n_posts).alias("failure_rate"),
        )
        .withColumn(
            "training_failure_rate",
            training.agg(avg(_is_download_failed().cast("int"))).scalar(),
        )
    )


def _is_download_failed() -> Column:
    return col("downloaded") == 0


def _feature_terms() -> Column:
    return array(
        categorical_term("host", regexp_extract("image_src", r"//([^/?#]*)", 1)),
        categorical_term(
            "ending", regexp_extract("image_src", r"\.(\w+)(?:[?#].*)?$", 1)
        ),
        categorical_term("is_image_or_video"),
        categorical_term("category"),
    )
