"""The Chosen Path search for similar sets (Christiani, Pagh and Sivertsen, ICDE 2018).

A run starts with all texts in one bucket. A bucket samples 1 / threshold sketch positions, on
average, and splits by the token in each. A pair at the threshold thus stays together in one child
on average, while less similar pairs soon part. Small buckets are compared by brute force. So are
those whose members are too alike for splitting to pay; they go to the exact check as a whole. Runs
are repeated as often as the target recall needs, and they advance side by side in the same jobs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from postmill.intermediate import resize_partitions, materialized, measured
from postmill.llm.near_duplicates.links import label_components
from postmill.llm.near_duplicates.shingles import SKETCH_SIZE, sketch_matrix
from postmill.llm.words import mix64, concat_ranges
from postmill.operators.skew import lookup_by_size

# So many splits happen in a task before the buckets' sizes are looked at again.
_SPLITS_PER_LEVEL = 4
_TEXTS_PER_SLICE = 1024


@dataclass(frozen=True)
class ChosenPath:
    """A pair at exactly ``threshold`` is found with at least ``recall``; closer ones more surely.

    A bucket of up to ``small_bucket`` texts is not split further. One that is still larger after
    ``max_levels`` goes to the exact check as a whole, so neither bound loses a pair.
    """

    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 128
    max_levels: int = 3

    def __post_init__(self):
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be from 0.5 to 1, and recall between 0 and 1"
            )

    def min_agreement(self) -> int:
        """Sketches with fewer equal tokens are dismissed, at a hundredth of the allowed loss."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_law()), (1 - self.recall) / 100)
        )

    def n_runs(self) -> int:
        """The runs after which a pair at the threshold has shared a path of the greatest depth."""
        share = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        extra, children = math.modf(1 / self.threshold)
        parted = np.zeros_like(share)
        for _ in range(self.max_levels * _SPLITS_PER_LEVEL):
            in_child = 1 - share * (1 - parted)
            parted = in_child**children * (1 - extra + extra * in_child)
        parted[: self.min_agreement()] = 1
        law, runs = self._agreement_law(), 1
        while law @ parted**runs > 1 - self.recall:
            runs += 1
        return runs

    def _agreement_law(self) -> np.ndarray:
        """The chance of each number of equal tokens, for a pair at the threshold."""
        n, p = SKETCH_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def find_candidate_edges(texts: DataFrame, search: ChosenPath) -> DataFrame:
    """From (node, sketch) to (bucket, node, other) rows that connect texts that may be similar.

    A bucket gives at most one row per member, however many of its pairs are candidates.
    """
    split = partial(_split_buckets, fan_out=1 / search.threshold)
    frontier = texts.select(
        "node", "sketch", lit(list(range(search.n_runs()))).alias("paths")
    )
    ties = []
    n_paths = texts.count() * search.n_runs()
    for level in range(1, search.max_levels + 1):
        paths = frontier.mapInArrow(split, "path long, node long")
        chunks = materialized(
            resize_partitions(
                _chunk_buckets(paths, n_paths, search.small_bucket), n_paths
            )
        )
        compared = _brute_force(chunks, texts, search.min_agreement())
        compared = materialized(resize_partitions(compared, n_paths))
        named = compared.withColumn("bucket", xxhash64("ties"))
        ties.append(named.select("bucket", inline("ties")))

        is_final = (col("is_alike") | lit(level == search.max_levels)).alias("is_final")
        verdicts = measured(compared.where("path IS NOT NULL").select("path", is_final))
        if not verdicts.n_rows:
            break
        large = lookup_by_size(chunks, verdicts, ["path"], "inner")
        members = large.select(
            "path", "leader", "is_final", explode("nodes").alias("node")
        )
        ties.append(members.where("is_final").select("path", "node", "leader"))
        going_on = members.where("NOT is_final")
        if not (n_paths := going_on.count()):
            break
        per_text = going_on.groupBy("node").agg(collect_list("path").alias("paths"))
        frontier = lookup_by_size(
            texts, measured(resize_partitions(per_text, n_paths)), ["node"], "inner"
        )
    return reduce(DataFrame.union, ties)


def _chunk_buckets(paths: DataFrame, n_paths: int, chunk_size: int) -> DataFrame:
    """The buckets of several texts, large ones cut into random chunks of about ``chunk_size``."""
    sizes = paths.groupBy("path").agg(
        count("*").alias("size"), F.min("node").alias("leader")
    )
    n_chunks = ceil(col("size") / chunk_size).alias("n_chunks")
    buckets = measured(
        resize_partitions(
            sizes.where("size > 1").select("path", "leader", n_chunks), n_paths
        )
    )
    chunk = pmod(xxhash64("path", "node"), col("n_chunks"))
    return (
        lookup_by_size(paths, buckets, ["path"], "inner")
        .groupBy("path", "leader", "n_chunks", chunk.alias("chunk"))
        .agg(sort_array(collect_set("node")).alias("nodes"))
    )


def _brute_force(chunks: DataFrame, texts: DataFrame, min_agreement: int) -> DataFrame:
    """Compare every small bucket, and the leader's chunk of each large one as a sample of it.

    Small buckets with the same members, as other runs make them, are compared once. Only the
    samples keep their ``path``.
    """
    distinct = (
        chunks.where(col("nodes")[0] == col("leader"))
        .select(when(col("n_chunks") > 1, col("path")).alias("path"), "nodes")
        .distinct()
    )
    return (
        distinct.withColumn("bucket", xxhash64("nodes"))
        .select("path", "bucket", explode("nodes").alias("node"))
        .join(texts, "node")
        .groupBy("path", "bucket")
        .agg(collect_list(struct("node", "sketch")).alias("members"))
        .mapInArrow(
            partial(_compare_sketches, min_agreement=min_agreement),
            "path long, is_alike boolean, ties array<struct<node: long, other: long>>",
        )
    )


def _split_buckets(
    batches: Iterator[pa.RecordBatch], fan_out: float
) -> Iterator[pa.RecordBatch]:
    """Take each text down from its buckets. A bucket's draws depend on its path alone."""
    for batch in batches:
        for first in range(0, len(batch), _TEXTS_PER_SLICE):
            part = batch.slice(first, _TEXTS_PER_SLICE)
            tokens = sketch_matrix(part["sketch"]).astype(np.uint64)
            text = np.repeat(
                np.arange(len(part)), part["paths"].value_lengths().to_numpy()
            )
            path = part["paths"].flatten().to_numpy().astype(np.uint64)
            for _ in range(_SPLITS_PER_LEVEL):
                draw = mix64(path + 1)
                n_children = (fan_out + draw / 2.0**64).astype(np.int64)
                child = concat_ranges(np.ones_like(n_children), n_children).view(
                    np.uint64
                )
                text = np.repeat(text, n_children)
                choice = mix64(np.repeat(draw, n_children) + child)
                path = mix64(choice + tokens[text, choice % SKETCH_SIZE])
            yield pa.record_batch(
                {"path": path.view(np.int64), "node": part["node"].take(text)}
            )


def _compare_sketches(
    batches: Iterator[pa.RecordBatch], min_agreement: int
) -> Iterator[pa.RecordBatch]:
    """``is_alike`` says that most pairs of the bucket are candidates."""
    for batch in batches:
        members = batch["members"].flatten()
        nodes = members.field("node").to_numpy()
        tokens = sketch_matrix(members.field("sketch"))
        bounds = batch["members"].offsets.to_numpy()
        others, is_alike = np.empty_like(nodes), []
        for first, end in pairwise(bounds):
            own = tokens[first:end]
            is_close = (own[:, None] == own).sum(
                axis=2, dtype=np.uint8
            ) >= min_agreement
            others[first:end] = label_components(nodes[first:end], is_close)
            is_alike.append(is_close.mean() > 0.5)
        tied = np.flatnonzero(nodes != others)
        pairs = pa.StructArray.from_arrays(
            [nodes[tied], others[tied]], ["node", "other"]
        )
        ties = pa.ListArray.from_arrays(np.searchsorted(tied, bounds), pairs)
        yield pa.record_batch(
            {"path": batch["path"], "is_alike": is_alike, "ties": ties}
        )
