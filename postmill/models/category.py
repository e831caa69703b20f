"""Predict a post's category from its words and tags, to impute missing labels and flag wrong ones.

Naive Bayes trains in a single aggregation and is robust to label noise. The model is a table with
one row per observed (term, category) pair. It is joined, never collected to the driver, so there
is no limit on the number of terms or categories.
"""

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    flatten,
    lit,
    log,
    log1p,
    max_by,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from postmill.folders import Folder
from postmill.functions.text import is_non_empty
from postmill.intermediate import materialized, measured
from postmill.models.features import is_holdout, post_terms
from postmill.operators.skew import lookup_by_size
from postmill.sinks.tables import SnapshotTable

# Pickle this module's UDFs by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pseudo-counts added to each category per vocabulary term, distributed by overall term frequency.
# Uniform smoothing would let common words outweigh the distinctive terms of a rare category.
SMOOTHING = 0.1

# Approximate limits on the number of weights summed per block of posts, and per batch in a task.
WEIGHTS_PER_BLOCK = 2**24
WEIGHTS_PER_STEP = 2**19

# A category's score is its prior, plus ``unseen`` for each in-vocabulary term of the post, plus the
# weights of its matching terms. A row with a null category marks the term as in-vocabulary.
_MODEL_SCHEMA = {"term": "string", "guess": "string"} | dict.fromkeys(
    ["weight", "prior", "unseen"], "double"
)

# Added to every post, to count the posts and to make the majority category a candidate.
_WILDCARD_TERM = "*"

_POST_COLUMNS = ["unique_id", "category"]


def split(store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split posts into a training set and a prediction set (holdout or missing a category)."""
    is_training = is_non_empty(col("category")) & ~is_holdout()
    return store.where(is_training), store.where(~is_training)


def train(posts: DataFrame, folder: Folder) -> None:
    """Count the terms of each category and save their log weights."""
    terms = posts.select(
        col("category").alias("guess"), explode_outer(_feature_terms()).alias("term")
    )
    counts = materialized(terms.groupBy("term", "guess").count())
    is_term = col("term") != _WILDCARD_TERM
    vocabulary = measured(
        counts.where(is_term).groupBy("term").agg(F.sum("count").alias("total"))
    )
    mean_total = vocabulary.df.agg(avg("total")).scalar()
    weight = log1p(col("count") / (SMOOTHING * col("total") / mean_total))

    n_terms = F.sum(when(is_term, col("count")).otherwise(0))
    categories = measured(
        counts.groupBy("guess").agg(
            log(F.max("count")).alias("prior"),
            (-log(n_terms / SMOOTHING + max(vocabulary.n_rows, 1))).alias("unseen"),
        )
    )
    majority_class = categories.df.agg(
        F.min(struct(-col("prior"), "guess"))["guess"]
    ).scalar()
    pairs = counts.where(is_term | (col("guess") == majority_class))
    weights = (
        lookup_by_size(
            lookup_by_size(pairs, vocabulary, ["term"]), categories, ["guess"]
        )
        .withColumn("weight", when(is_term, weight).otherwise(0))
        .unionByName(
            vocabulary.df.withColumn("weight", lit(1)), allowMissingColumns=True
        )
    )
    SnapshotTable(folder, _MODEL_SCHEMA).publish(weights)


def predict(posts: DataFrame, folder: Folder) -> DataFrame:
    """Return each post's most likely category and its probability under the saved model.

    The candidates are the majority category and every category that shares a term with the post.

    Common words occur in every category, so joining to one row per (post, term, category) would
    fan out to hundreds of rows per post. Instead, posts are hash-partitioned into bounded blocks,
    and each block receives a term's weights once, no matter how many of its posts contain the term.
    """
    model = SnapshotTable(folder, _MODEL_SCHEMA).read()
    inputs = materialized(posts.select(*_POST_COLUMNS, _feature_terms().alias("terms")))
    n_blocks = _choose_num_blocks(inputs, model)
    inputs = inputs.withColumn(
        "block", pmod(xxhash64(*_POST_COLUMNS), lit(n_blocks)).cast("int")
    )
    blocks = (
        inputs.repartitionById(n_blocks, "block")
        .groupBy("block", *_POST_COLUMNS)
        .agg(flatten(collect_list("terms")).alias("terms"))
    )
    weights = (
        inputs.select(col("block").alias("for_block"), explode("terms").alias("term"))
        .distinct()
        # Force a sort-merge join: the model's small compressed size could trigger a huge broadcast.
        .join(_group_by_term(model).hint("merge"), "term")
        .repartitionById(n_blocks, "for_block")
    )
    cogrouped = blocks.groupBy("block").cogroup(weights.groupBy("for_block"))
    output_schema = inputs.select(*_POST_COLUMNS).schema.add(
        "predicted_category", "string"
    )
    return cogrouped.applyInArrow(
        _predict_block, output_schema.add("confidence", "double")
    )


def evaluate(store: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute holdout accuracy for the model and for a majority-class baseline."""
    training, _ = split(store)
    category = col("category")
    majority_class = (
        training.groupBy(category).count().agg(max_by(category, "count")).scalar()
    )
    return (
        predictions.where(is_non_empty(category))
        .withColumn("commonest", majority_class)
        .agg(
            count("*").alias("n_held_out"),
            avg((category == col("predicted_category")).cast("int")).alias("accuracy"),
            avg((category == col("commonest")).cast("int")).alias("baseline_accuracy"),
        )
    )


def _feature_terms() -> Column:
    return array_append(post_terms(), _WILDCARD_TERM)


def _choose_num_blocks(inputs: DataFrame, model: DataFrame) -> int:
    """Return enough blocks to use every core and to fit the worst-case categories per term."""
    n_terms = inputs.agg(F.sum(size("terms"))).first()[0] or 0
    max_fanout = model.groupBy("term").count().agg(F.max("count")).first()[0] or 1
    parallelism = inputs.sparkSession.sparkContext.defaultParallelism
    return max(n_terms * max_fanout // WEIGHTS_PER_BLOCK + 1, parallelism)


def _group_by_term(model: DataFrame) -> DataFrame:
    """Aggregate to one row per term with array columns, sorted so that they compress well."""
    columns = ["guess", "weight", "prior", "unseen"]
    entries = sort_array(collect_list(when(col("guess").isNotNull(), struct(*columns))))
    return (
        model.groupBy("term")
        .agg(entries.alias("entries"))
        .select("term", *(col("entries")[name].alias(name) for name in columns))
    )


def _predict_block(posts: pa.Table, model: pa.Table) -> pa.Table:
    weights = _BlockWeights(model)
    n_terms = pc.list_value_length(posts["terms"]).to_numpy()
    batch_ids = np.cumsum(n_terms) * weights.widths.max(initial=1) // WEIGHTS_PER_STEP
    offsets = [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(posts)]
    return pa.concat_tables(
        weights.predict(posts[start:end]) for start, end in pairwise(offsets)
    )


class _BlockWeights:
    """The model weights needed to score one block. Categories are indexed in name order."""

    def __init__(self, model: pa.Table) -> None:
        self.terms = model["term"].combine_chunks()
        self.is_term = pc.not_equal(model["term"], _WILDCARD_TERM).to_numpy()
        self.widths = pc.list_value_length(model["guess"]).to_numpy()
        self.ends = np.cumsum(self.widths)
        categories = pc.list_flatten(model["guess"])
        self.names = pc.unique(categories).sort()
        self.guess = pc.index_in(categories, self.names).to_numpy()
        self.weight = pc.list_flatten(model["weight"]).to_numpy()
        self.prior, self.unseen = np.empty((2, len(self.names)))
        self.prior[self.guess] = pc.list_flatten(model["prior"]).to_numpy()
        self.unseen[self.guess] = pc.list_flatten(model["unseen"]).to_numpy()

    def predict(self, posts: pa.Table) -> pa.Table:
        """Return each post's top-scoring candidate, breaking ties by name, or null if none."""
        post_idx, label, score = self._candidates(posts["terms"])
        max_score = np.full(len(posts), -np.inf)
        best = np.full(len(posts), len(self.names))
        np.maximum.at(max_score, post_idx, score)
        odds = np.exp(score - max_score[post_idx])
        np.minimum.at(best, post_idx[odds == 1], label[odds == 1])
        null_mask = best == len(self.names)
        total_odds = pa.array(
            np.bincount(post_idx, odds, len(posts)), pa.float64(), mask=null_mask
        )
        return (
            posts.select(_POST_COLUMNS)
            .append_column(
                "predicted_category", self.names.take(pa.array(best, mask=null_mask))
            )
            .append_column("confidence", pc.divide(1.0, total_odds))
        )

    def _candidates(
        self, terms: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return post index, category index and score for each post and category sharing a term."""
        term_idx = (
            pc.index_in(pc.list_flatten(terms), self.terms).fill_null(-1).to_numpy()
        )
        post_idx = np.repeat(
            np.arange(len(terms)), pc.list_value_length(terms).to_numpy()
        )
        post_idx = post_idx[term_idx >= 0]
        term_idx = term_idx[term_idx >= 0]
        n_known = np.bincount(post_idx[self.is_term[term_idx]], minlength=len(terms))

        sizes = self.widths[term_idx]
        entry_idx = np.arange(sizes.sum()) + np.repeat(
            self.ends[term_idx] - np.cumsum(sizes), sizes
        )
        pairs = pc.dictionary_encode(
            np.repeat(post_idx * len(self.names), sizes) + self.guess[entry_idx]
        )
        weight = np.bincount(pairs.indices.to_numpy(), self.weight[entry_idx])
        post_idx, label = np.divmod(pairs.dictionary.to_numpy(), len(self.names))
        return (
            post_idx,
            label,
            self.prior[label] + n_known[post_idx] * self.unseen[label] + weight,
        )
