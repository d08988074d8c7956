"""Numeric column expressions.

Per-feature expressions are built as SQL strings, so a wide table needs a single JVM call
rather than thousands.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, from_json, greatest, lit, log1p, when

# Machine epsilon for doubles; scores are clipped to [epsilon, 1 - epsilon] before taking logarithms.
PROBABILITY_EPSILON = 2.0**-52
_MAX_CHAIN_LENGTH = 32


def quoted(name: str) -> str:
    """Quote a column name so it is safe to use in SQL, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return col(quoted(name))


def double_sql(value: float) -> str:
    """Return a SQL literal that round-trips to exactly this double."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def _chain_sql(terms: Sequence[str], operator: str) -> str:
    """Join terms with an operator, parenthesizing in groups because the analyzer recurses once per expression level."""
    if len(terms) <= _MAX_CHAIN_LENGTH:
        return f"({f' {operator} '.join(terms)})"
    starts = range(0, len(terms), _MAX_CHAIN_LENGTH)
    return _chain_sql(
        [
            _chain_sql(terms[start : start + _MAX_CHAIN_LENGTH], operator)
            for start in starts
        ],
        operator,
    )


def sum_sql(terms: Sequence[str]) -> str:
    return _chain_sql(terms, "+")


def nan_if_missing_sql(name: str) -> str:
    """Return SQL that casts a column to a non-nullable double, mapping null, NaN and infinite values to NaN.

    Arithmetic on the result needs no null checks. That keeps generated code short, which matters because the JVM
    does not JIT-compile methods larger than 8,000 bytes.
    """
    value = f"coalesce(double({quoted(name)}), double('nan'))"
    return f"({value} + {value} * 0D)"


def all_finite_sql(names: Iterable[str]) -> str:
    """Return a SQL predicate that no column is null, NaN or infinite; only a finite value times zero equals zero."""
    terms = [f"coalesce(double({quoted(name)}), double('nan')) * 0D" for name in names]
    return f"({sum_sql(terms or ['0D'])} = 0D)"


def constant_array(values: list, data_type: str) -> Column:
    """Build a single constant from a possibly nested list, avoiding the per-element JVM calls of ``lit``."""
    return from_json(lit(json.dumps(values)), data_type)


def feature_sql(name: str) -> str:
    """Return SQL that casts a column to double (true becomes 1), mapping null, NaN and infinite values to null."""
    return (
        f"if(abs(double({quoted(name)})) < double('inf'), double({quoted(name)}), null)"
    )


def is_finite(value: Column) -> Column:
    return F.abs(value) < math.inf


def sigmoid(margin: Column) -> Column:
    """Map a margin to [0, 1]; extreme margins saturate at exactly 0 or 1."""
    return 1.0 / (1.0 + exp(-margin))


def softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) without overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def array_softplus(values: np.ndarray) -> np.ndarray:
    """Compute ``softplus`` on a NumPy array inside a task. Unlike ``np.logaddexp``, these operations use SIMD."""
    return np.maximum(values, 0.0) + np.log1p(np.exp(-np.abs(values)))


def clip_probability(score: Column) -> Column:
    """Clip a score to lie strictly between 0 and 1, preserving nulls."""
    low = PROBABILITY_EPSILON
    high = 1.0 - PROBABILITY_EPSILON
    return when(score < low, low).when(score > high, high).otherwise(score)


def squared(value: Column) -> Column:
    return value * value
