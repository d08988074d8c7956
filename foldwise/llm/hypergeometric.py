"""Hypergeometric sampling as column expressions. Samples are deterministic per key, so task retries reproduce them."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from foldwise.llm.documents import let

# By Hoeffding's bound, counts further from the mean than this multiple of sqrt(n) have probability below 1e-21.
_REACH = 5.0
# Appending to an array copies it, so categories are sampled in chunks of this size.
KINDS_PER_BUNDLE = 256


def _gumbel(*keys: Column) -> Column:
    uniform = (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2.0**52
    return -log(-log(uniform))


def hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of the ``successes`` in a ``population`` are selected in ``draws`` draws without replacement.

    Uses the Gumbel-max trick: one pass over the possible counts finds the argmax of log-probability plus Gumbel noise.
    """
    mean = draws.cast("double") * successes / greatest(population, lit(1))
    max_deviation = _REACH * sqrt(least(successes, draws))
    min_count = greatest(
        lit(0), draws - (population - successes), floor(mean - max_deviation)
    )
    max_count = least(successes, draws, ceil(mean + max_deviation))

    def make_state(log_mass: Column, score: Column, best: Column) -> Column:
        return struct(
            log_mass.alias("log_mass"), score.alias("score"), best.alias("best")
        )

    def step(acc: Column, count: Column) -> Column:
        score = acc.log_mass + _gumbel(key, count)
        pmf_ratio = (
            (successes - count)
            / (count + 1)
            * (draws - count)
            / (population - successes - draws + count + 1)
        )
        best = when(score > acc.score, count).otherwise(acc.best)
        return make_state(
            acc.log_mass + log(pmf_ratio), greatest(score, acc.score), best
        )

    return aggregate(
        sequence(min_count, max_count),
        make_state(lit(0.0), lit(-math.inf), min_count),
        step,
    ).best


def multivariate_hypergeometric(counts: Column, draws: Column, key: Column) -> Column:
    """Sample the number of items per category in ``draws`` draws without replacement, given the category ``counts``.

    Draws are allocated across chunks of categories first and then within each chunk, which gives the same distribution.
    """

    def split_into_chunks(values: Column) -> Column:
        starts = sequence(lit(1), greatest(size(values), lit(1)), lit(KINDS_PER_BUNDLE))
        return transform(starts, lambda start: F.slice(values, start, KINDS_PER_BUNDLE))

    def sample_chunks(chunks: Column) -> Column:
        draws_per_chunk = _sample_sequentially(
            transform(chunks, array_total), draws, key
        )
        return transform(
            draws_per_chunk,
            lambda n, i: _sample_sequentially(chunks[i], n, xxhash64(key, -1 - i)),
        )

    return flatten(let(let(counts, split_into_chunks), sample_chunks))


def _sample_sequentially(counts: Column, draws: Column, key: Column) -> Column:
    def make_state(
        population: Column, remaining_draws: Column, sampled_counts: Column
    ) -> Column:
        return struct(
            population.alias("pool"),
            remaining_draws.alias("wanted"),
            sampled_counts.alias("taken"),
        )

    def step(acc: Column, count: Column) -> Column:
        return let(
            hypergeometric(acc.pool, count, acc.wanted, xxhash64(key, size(acc.taken))),
            lambda n_sampled: make_state(
                acc.pool - count,
                acc.wanted - n_sampled,
                array_append(acc.taken, n_sampled),
            ),
        )

    return aggregate(
        counts,
        make_state(array_total(counts), draws, array().cast("array<long>")),
        step,
    ).taken


def array_total(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)
