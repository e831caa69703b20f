"""Uniform shuffle into shards of exact sizes (based on Gustedt, J. Discrete Algorithms, 2008).

Under a uniform permutation, the row counts sent from each partition to each shard follow a
hypergeometric distribution. Sample that matrix, permute each partition, assign contiguous runs of
the sampled lengths to the shards, then permute each shard. Rows cross the network only once.

Rows are processed only by Spark built-in functions. The driver collects one count per partition.
"""

import json
import math
import random
from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    from_json,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    rand,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from postmill.intermediate import materialized
from postmill.llm.rows import unpack_rows, row_struct
from postmill.session import shuffle_partitions

# The matrix is broadcast, so input partitions are coalesced to keep it within this many cells.
MAX_MATRIX_CELLS = 2**21

# Number of low bits in monotonically_increasing_id() that hold the row index within a partition.
_RANK_BITS = 33


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Shuffle rows uniformly, adding ``shard`` and ``slot`` (consecutive from 0 in each shard).

    Shard sizes differ by at most one, with larger shards first. Assignment ignores row values, so
    nulls, long texts and duplicates get no special handling, and duplicates are not co-located.
    Some shards are empty if there are too few rows. The order is deterministic for a given seed
    and input partitions. Other columns pass through.

    The first permutation is materialized in the shared directory and determines all later
    assignments, so a retried task routes each row exactly as the failed attempt did.
    """
    if not 1 <= n_shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"n_shards must be between 1 and {MAX_MATRIX_CELLS}")
    rng = random.Random(seed)
    permuted = _permute_partitions(df.coalesce(MAX_MATRIX_CELLS // n_shards), rng)
    source_sizes = dict(sorted(permuted.groupBy("source").count().collect()))
    sharded = _assign_shards(permuted, source_sizes, n_shards, rng)
    n_tasks = max(len(source_sizes), shuffle_partitions(df.sparkSession))
    shuffled = _permute_shards(sharded, n_shards, math.ceil(n_tasks / n_shards), rng)
    return unpack_rows(shuffled, shard=col("shard"), slot=col("slot"))


def write_shards(df: DataFrame, path: str, n_shards: int, seed: int = 0) -> None:
    """Write a new Parquet table partitioned by shard. Each file holds a sorted range of slots."""
    sharded = shuffle_into_shards(df, n_shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    sharded.write.partitionBy("shard").parquet(path)


def communication_matrix(
    source_sizes: Sequence[int], n_shards: int, rng: random.Random
) -> Iterator[list[int]]:
    """Yield each source partition's row counts per shard, sampled for a uniform shuffle."""
    base_size, remainder = divmod(sum(source_sizes), n_shards)
    capacity = [base_size + (shard < remainder) for shard in range(n_shards)]
    for n_unassigned in source_sizes:
        counts, later_capacity = [], sum(capacity)
        for shard in range(n_shards):
            later_capacity -= capacity[shard]
            counts.append(
                _sample_hypergeometric(
                    capacity[shard], later_capacity, n_unassigned, rng
                )
            )
            capacity[shard] -= counts[-1]
            n_unassigned -= counts[-1]
        yield counts


def _sample_hypergeometric(
    n_good: int, n_bad: int, n_draws: int, rng: random.Random
) -> int:
    """Sample the number of successes in ``n_draws`` draws without replacement.

    Ratio-of-uniforms (Stadlober, 1990) needs few iterations, even for a population of billions.
    """
    total = n_good + n_bad
    min_k = max(0, n_draws - n_bad)
    max_k = min(n_good, n_draws)
    if min_k == max_k:
        return min_k
    mean = n_draws * n_good / total
    mode = (n_draws + 1) * (n_good + 1) // (total + 2)
    variance = mean * n_bad / total * (total - n_draws) / (total - 1)
    width = 2 * math.sqrt(2 / math.e * (variance + 0.5)) + 3 - 2 * math.sqrt(3 / math.e)

    def contingency_table(k: int) -> tuple[int, ...]:
        return k, n_good - k, n_draws - k, n_bad - n_draws + k

    while True:
        u = 1 - rng.random()
        k = math.floor(mean + 0.5 + width * (rng.random() - 0.5) / u)
        if min_k <= k <= max_k:
            if 2 * math.log(u) <= sum(
                map(_log_factorial_ratio, contingency_table(mode), contingency_table(k))
            ):
                return k


def _log_factorial_ratio(a: int, b: int) -> float:
    """Return log(a! / b!), using Stirling's series for large inputs to avoid cancellation error."""
    if min(a, b) < 1000:
        return math.lgamma(a + 1) - math.lgamma(b + 1)
    return (a + 0.5) * math.log1p((a - b) / b) + (a - b) * (
        math.log(b) - 1 - 1 / (12 * a * b)
    )


def _permute_partitions(df: DataFrame, rng: random.Random) -> DataFrame:
    """Permute each partition and materialize (source partition, rank within it, row)."""
    numbered = (
        df.select(row_struct())
        .sortWithinPartitions(rand(rng.getrandbits(62)))
        .withColumn("number", monotonically_increasing_id())
    )
    source = shiftright("number", _RANK_BITS).alias("source")
    rank = (col("number") % 2**_RANK_BITS).alias("rank")
    return materialized(numbered.select(source, rank, "row"))


def _assign_shards(
    permuted: DataFrame, source_sizes: dict[int, int], n_shards: int, rng: random.Random
) -> DataFrame:
    """Add ``shard`` by splitting each source partition's ranks per the communication matrix."""
    matrix = communication_matrix(list(source_sizes.values()), n_shards, rng)
    runs = [
        {"source": s, "ends": list(accumulate(counts))}
        for s, counts in zip(source_sizes, matrix)
    ]
    parsed = from_json(
        lit(json.dumps(runs)), "array<struct<source: long, ends: array<long>>>"
    )
    run_bounds = permuted.sparkSession.range(1, numPartitions=1).select(inline(parsed))
    shard = _find_run_index(col("rank"), col("ends"), n_shards)
    return (
        permuted.join(broadcast(run_bounds), "source")
        .withColumn("shard", shard)
        .drop("ends")
    )


def _find_run_index(rank: Column, ends: Column, n_runs: int) -> Column:
    """Binary search for the index of the run containing ``rank`` (10 steps for 1,000 shards)."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(ends, index + step - 1) <= rank, index + step).otherwise(index)

    steps = [1 << bit for bit in reversed(range(n_runs.bit_length()))]
    return aggregate(lit(steps), lit(0), advance)


def _permute_shards(
    sharded: DataFrame, n_shards: int, buckets_per_shard: int, rng: random.Random
) -> DataFrame:
    """Add ``slot``. Each shard is split into random buckets (``lane``) so it need not fit in one
    task. Permuting each bucket and concatenating them still gives a uniform permutation.
    """
    bucket_hash, sort_hash = (
        xxhash64(lit(rng.getrandbits(62)), "source", "rank") for _ in range(2)
    )
    bucket = col("shard") * buckets_per_shard + pmod(
        bucket_hash, lit(buckets_per_shard)
    )
    bucketed = sharded.withColumn("lane", bucket.cast("int"))

    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    bucket_offsets = (
        bucketed.groupBy("shard", "lane")
        .count()
        .select("lane", (cumulative_count - col("count")).alias("first_slot"))
    )
    row_num = row_number().over(
        Window.partitionBy("lane").orderBy(sort_hash, "source", "rank")
    )
    # There is one bucket per task, which bounds the broadcast size.
    return (
        bucketed.repartitionById(n_shards * buckets_per_shard, col("lane"))
        .withColumn("place", row_num)
        .join(broadcast(bucket_offsets), "lane")
        .withColumn("slot", col("first_slot") + col("place") - 1)
    )
