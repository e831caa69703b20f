"""Cluster posts into themes using spherical k-means on TF-IDF vectors of words and tags.

With Euclidean distance, the most generic centroid is close to every short text and is assigned
most posts. Cosine distance ignores a centroid's magnitude, which keeps the clusters separate.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sort_array,
    struct,
)

from postmill.folders import Folder
from postmill.intermediate import cached
from postmill.models.features import build_hashing_tf, post_terms
from postmill.models.storage import load_model, save_model
from postmill.operators.keyed import top_n_per_key
from postmill.sinks.tables import publish_result

N_FEATURES = 2**13

# Cosine is undefined for zero vectors, so each post gets a bias term and each term a weight floor.
_BIAS_TERM = "*"
_MIN_WEIGHT = 1e-6


def train(
    posts: DataFrame, folder: Folder, n_themes: int = 16, seed: int = 100
) -> None:
    """Fit and save the model, unless there are no posts."""
    hashing_tf = build_hashing_tf(N_FEATURES, "present")
    kmeans = KMeans(
        k=n_themes,
        distanceMeasure="cosine",
        maxIter=15,
        seed=seed,
        predictionCol="theme",
    )
    with cached(hashing_tf.transform(_with_terms(posts)).select("present")) as examples:
        if examples.isEmpty():
            return
        weights = IDF(inputCol="present", minDocFreq=2).fit(examples).idf + _MIN_WEIGHT
        scaler = ElementwiseProduct(
            scalingVec=weights, inputCol="present", outputCol="features"
        )
        kmeans_model = kmeans.fit(scaler.transform(examples))
    save_model(PipelineModel([hashing_tf, scaler, kmeans_model]), folder)


def predict(posts: DataFrame, folder: Folder) -> DataFrame:
    """Return each post's ``terms`` and its nearest ``theme`` under the saved model."""
    posts = _with_terms(posts)
    model = load_model(folder)
    clustered = (
        posts.withColumn("theme", lit(0)) if model is None else model.transform(posts)
    )
    return clustered.select(
        "unique_id", array_remove("terms", _BIAS_TERM).alias("terms"), "theme"
    )


def summarize_themes(clustered: DataFrame, n_words: int = 10) -> DataFrame:
    """Return each theme's post count and top terms: frequent in the theme and rare elsewhere."""
    counts = (
        clustered.select("theme", explode("terms").alias("term"))
        .groupBy("theme", "term")
        .count()
    )
    share_in_theme = col("count") / F.sum("count").over(Window.partitionBy("term"))
    scored = counts.withColumn("typicality", col("count") * share_in_theme)
    top_terms = (
        top_n_per_key(scored, ["theme"], [desc("typicality"), "term"], n_words)
        .groupBy("theme")
        .agg(sort_array(collect_list(struct("place", "term")))["term"].alias("words"))
    )
    return (
        clustered.groupBy("theme")
        .agg(count("*").alias("n_posts"))
        .join(top_terms, "theme", "left")
    )


def discover_themes(store: DataFrame, folder: Folder) -> DataFrame:
    """Write ``model``, ``posts`` and ``themes`` under the folder; return each post's theme."""
    train(store, folder / "model")
    clustered = publish_result(predict(store, folder / "model"), folder / "posts")
    publish_result(summarize_themes(clustered), folder / "themes")
    return clustered.select("unique_id", "theme")


def _with_terms(posts: DataFrame) -> DataFrame:
    return posts.select(
        "unique_id", array_append(post_terms(), _BIAS_TERM).alias("terms")
    )
