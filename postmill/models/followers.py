"""Impute missing follower counts with ridge regression on the log count."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    least,
    lit,
    log,
    sqrt,
)

from postmill.folders import Folder
from postmill.intermediate import cached
from postmill.models.features import (
    build_hashing_tf,
    is_holdout,
    categorical_term,
    post_terms,
)
from postmill.models.storage import load_model, save_model

# Regularisation strength: a term seen in this many posts gets half its unpenalised weight.
PRIOR_POSTS = 5.0

_MAX_FOLLOWER_COUNT = float(2**63)


def split(store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split posts into a training set and a prediction set (holdout or no positive count)."""
    is_training = _has_follower_count() & ~is_holdout()
    return store.where(is_training), store.where(~is_training)


def train(posts: DataFrame, folder: Folder) -> None:
    """Fit and save the model, unless there are no posts. Caching avoids re-tokenising the text."""
    hashing_tf = build_hashing_tf()
    labelled_terms = posts.select(
        _feature_terms().alias("terms"), log("follower_count").alias("label")
    )
    with cached(hashing_tf.transform(labelled_terms).drop("terms")) as examples:
        n_posts = examples.count()
        if n_posts == 0:
            return
        regression = LinearRegression(
            solver="l-bfgs",
            regParam=PRIOR_POSTS / n_posts,
            standardization=False,
            maxIter=30,
            tol=1e-3,
        )
        save_model(PipelineModel([hashing_tf, regression.fit(examples)]), folder)


def predict(posts: DataFrame, folder: Folder) -> DataFrame:
    """Predict follower counts with the saved model, clamped to be finite and at least 1."""
    model = load_model(folder)
    if model is None:
        count = lit(None).cast("double")
    else:
        posts = model.transform(posts.withColumn("terms", _feature_terms()))
        count = least(greatest(exp("prediction"), lit(1.0)), lit(_MAX_FOLLOWER_COUNT))
    return posts.select("unique_id", "follower_count", count.alias("predicted_count"))


def evaluate(store: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute log-scale holdout RMSE for the model and for a training-mean baseline."""
    training, _ = split(store)

    def log_rmse(log_prediction: Column) -> Column:
        return sqrt(avg((log_prediction - log("follower_count")) ** 2))

    return (
        predictions.where(_has_follower_count())
        .withColumn("mean_log", training.agg(avg(log("follower_count"))).scalar())
        .agg(
            F.count("*").alias("n_held_out"),
            log_rmse(log("predicted_count")).alias("log_rmse"),
            log_rmse(col("mean_log")).alias("baseline_log_rmse"),
        )
    )


def _has_follower_count() -> Column:
    return coalesce("follower_count", lit(0)) > 0


def _feature_terms() -> Column:
    return concat(
        post_terms(), array(categorical_term("category"), categorical_term("is_video"))
    )
