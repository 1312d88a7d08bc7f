"""Sample the sender-to-receiver row counts of a uniform random permutation.

With fixed sender and receiver totals, this matrix is multivariate hypergeometric. It is sampled by
recursive bisection: first the counts from the lower half of the senders to each receiver, then the
same within each half. Each draw in turn bisects the receivers. Only built-in Spark functions are
used, and sender ranges are distributed across the cluster, so each task holds few matrix rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.expressions import constant, let, uniform
from tallyhouse.session import get_shuffle_partitions

_HALVINGS_PER_STAGE = 4


def communication_matrix(
    spark: SparkSession,
    sender_totals: Sequence[int],
    receiver_totals: Sequence[int],
    seed: int,
) -> DataFrame:
    """Return one row per `sender`, where `bounds[r]` counts its rows sent to receivers before r.

    `sender_totals` and `receiver_totals` must have equal sums and power-of-two lengths.
    """
    sender_offsets = constant([0, *accumulate(sender_totals)], "array<long>")
    matrix_df = spark.range(1, numPartitions=1).select(
        lit(0).alias("sender"),
        constant([0, *accumulate(receiver_totals)], "array<long>").alias("bounds"),
    )
    sender = col("sender")
    bounds = col("bounds")
    middle = col("middle")

    def split_bounds(lower_bounds: Column) -> Column:
        upper_bounds = zip_with(
            bounds, lower_bounds, lambda total, lower: total - lower
        )
        return array(
            struct(sender, lower_bounds.alias("bounds")),
            struct(middle.alias("sender"), upper_bounds.alias("bounds")),
        )

    lower_count = get(sender_offsets, middle) - get(sender_offsets, sender)
    rng_key = xxhash64(lit(seed), middle)
    halves = inline(
        let(
            _sample_multivariate_hypergeometric(
                bounds, len(receiver_totals), lower_count, rng_key
            ),
            split_bounds,
        )
    )
    for level in range(1, len(sender_totals).bit_length()):
        if level % _HALVINGS_PER_STAGE == 0:
            matrix_df = matrix_df.repartition(get_shuffle_partitions(spark), "sender")
        matrix_df = matrix_df.withColumn(
            "middle", sender + (len(sender_totals) >> level)
        ).select(halves)
    return matrix_df


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, rng_key: Column
) -> Column:
    """Sample from Hypergeometric(`population`, `successes`, `draws`), seeded by `rng_key`.

    Uses the Gumbel-max trick: maximizing log-probability plus Gumbel noise gives an exact sample.
    Only tail outcomes with a combined probability below 2^-60 are skipped.
    """
    mean = successes.cast("double") * draws / population
    radius = 10 * sqrt(mean) + 30
    min_count = greatest(lit(0), draws + successes - population, floor(mean - radius))
    max_count = least(successes, draws, ceil(mean + radius))

    def make_state(log_prob: Column, score: Column, outcome: Column) -> Column:
        best = struct(score.alias("score"), outcome.alias("outcome"))
        return struct(log_prob.alias("log_chance"), best.alias("best"))

    def update_state(acc: Column, count: Column) -> Column:
        next_prob_ratio = ((successes - count) / (count + 1)) * (
            (draws - count) / (population - successes - draws + count + 1)
        )
        score = acc["log_chance"] - log(-log(uniform(rng_key, count)))
        candidate = struct(score.alias("score"), count.alias("outcome"))
        return struct(
            (acc["log_chance"] + log(next_prob_ratio)).alias("log_chance"),
            greatest(acc["best"], candidate).alias("best"),
        )

    initial_state = make_state(lit(0.0), lit(float("-inf")), min_count)
    sample = aggregate(sequence(min_count, max_count), initial_state, update_state)[
        "best"
    ]["outcome"]
    return when((successes == 0) | (draws == 0), lit(0)).otherwise(sample)


def _sample_multivariate_hypergeometric(
    bounds: Column, num_groups: int, draws: Column, rng_key: Column
) -> Column:
    """Sample `draws` items from groups with cumulative sizes `bounds`; return cumulative counts."""

    def bisect_ranges(cum_counts: Column, stride: Column) -> Column:
        def with_midpoint(cum_count: Column, index: Column) -> Column:
            low, middle, high = (
                get(bounds, (2 * index + step) * stride) for step in range(3)
            )
            sizes = array(
                high - low, middle - low, get(cum_counts, index + 1) - cum_count
            )
            lower_count = let(
                array_append(sizes, xxhash64(rng_key, stride, index)),
                lambda params: sample_hypergeometric(
                    params[0], params[1], params[2], params[3]
                ),
            )
            is_last = index == size(cum_counts) - 1
            split_counts = array(cum_count, cum_count + lower_count)
            return when(is_last, array(cum_count)).otherwise(split_counts)

        return flatten(transform(cum_counts, with_midpoint))

    strides = constant(
        [num_groups >> level for level in range(1, num_groups.bit_length())],
        "array<int>",
    )
    return aggregate(strides, array(lit(0), draws), bisect_ranges)
