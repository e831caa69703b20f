"""Suggest tags for untagged posts using association rules from words and category to tags.

A tag's score for a post is the highest confidence among the matching rules. A post's top three
tags are therefore always in the top three of one of its antecedents (column ``cue``), so pruning
to three rules per antecedent is lossless. The model is a table and is joined, never collected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    arrays_overlap,
    avg,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    flatten,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)

from postmill.folders import Folder
from postmill.functions.text import parse_tags
from postmill.intermediate import measured
from postmill.models.features import is_holdout, categorical_term, text_words
from postmill.operators.keyed import top_n_per_key
from postmill.operators.skew import lookup_by_size
from postmill.sinks.tables import SnapshotTable

N_SUGGESTIONS = 3

# Smoothing added to an antecedent's post count, so rare antecedents cannot reach high confidence.
PRIOR_POSTS = 5

# ``doubt`` is 1 - confidence, so an ascending sort puts the best rules first.
_RULES_SCHEMA = {"cue": "string", "rules": "array<struct<doubt:double,tag:string>>"}

# An antecedent added to every post. Its rules suggest the most frequent tags overall.
_BIAS_TERM = "*"
# Added to every post's tags, so that the same pass also counts the posts per antecedent.
_WILDCARD_TAG = ""


def split(store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split posts into a training set and a prediction set (holdout or untagged)."""
    is_training = _is_tagged() & ~is_holdout()
    return store.where(is_training), store.where(~is_training)


def train(posts: DataFrame, folder: Folder) -> None:
    """Save the three tags that co-occur most often with each antecedent."""
    pair_counts = (
        posts.select(
            array_append(_tags(), _WILDCARD_TAG).alias("tags"),
            _antecedent_terms().alias("cues"),
        )
        .select("tags", explode_outer("cues").alias("cue"))
        .select("cue", explode_outer("tags").alias("tag"))
        .groupBy("cue", "tag")
        .count()
    )
    antecedent_count = F.max("count").over(Window.partitionBy("cue"))
    rules = (
        top_n_per_key(pair_counts, ["cue"], [desc("count"), "tag"], N_SUGGESTIONS + 1)
        .withColumn("doubt", 1 - col("count") / (antecedent_count + PRIOR_POSTS))
        .where(col("tag") != _WILDCARD_TAG)
        .groupBy("cue")
        .agg(collect_list(struct("doubt", "tag")).alias("rules"))
    )
    SnapshotTable(folder, _RULES_SCHEMA).publish(rules)


def predict(posts: DataFrame, folder: Folder) -> DataFrame:
    """Suggest three distinct tags per post from the saved rules, with the best at ``place`` 1."""
    antecedents = posts.select("unique_id", explode(_antecedent_terms()).alias("cue"))
    ranked_tags = array_distinct(sort_array(flatten(collect_list("rules")))["tag"])
    return (
        lookup_by_size(
            antecedents,
            measured(SnapshotTable(folder, _RULES_SCHEMA).read()),
            ["cue"],
            "inner",
        )
        .groupBy("unique_id")
        .agg(F.slice(ranked_tags, 1, N_SUGGESTIONS).alias("best"))
        .select("unique_id", posexplode_outer("best").alias("place", "tag"))
        .withColumn("place", col("place") + 1)
    )


def evaluate(store: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute the hit rate on tagged holdout posts for the model and for a popularity baseline."""
    training, holdout = split(store)
    top_tags = (
        training.select(explode(_tags()).alias("tag"))
        .groupBy("tag")
        .count()
        .orderBy(desc("count"), "tag")
        .limit(N_SUGGESTIONS)
        .agg(collect_list("tag"))
    )

    def hit_rate(prediction_col: str) -> Column:
        return avg(arrays_overlap("tags", prediction_col).cast("int"))

    suggestions = predictions.groupBy("unique_id").agg(
        collect_list("tag").alias("suggested")
    )
    return (
        holdout.where(_is_tagged())
        .select("unique_id", _tags().alias("tags"))
        .join(suggestions, "unique_id")
        .withColumn("commonest", top_tags.scalar())
        .agg(
            count("*").alias("n_held_out"),
            hit_rate("suggested").alias("hit_rate"),
            hit_rate("commonest").alias("baseline_hit_rate"),
        )
    )


def _tags() -> Column:
    return parse_tags(col("tag_list"))


def _is_tagged() -> Column:
    return btrim(coalesce("tag_list", lit("")), lit(", ")) != ""


def _antecedent_terms() -> Column:
    return concat(text_words(), array(categorical_term("category"), lit(_BIAS_TERM)))
