"""Rounding and ratio helpers with one rounding rule everywhere.

Published figures round halves away from zero. On doubles the rule is
applied as ``round(x * 10^d) / 10^d`` so that the same figure comes out of
Spark and of an embedded SQL engine (their ``round`` of a double disagree at
exact halves). Decimals are rounded exactly with Spark's HALF_UP.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def round_half_away(col: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.round(c.cast("double") * F.lit(scale), 0) / F.lit(scale)


def round_decimal(col: Column | str, digits: int, precision: int) -> Column:
    """Round a decimal exactly (HALF_UP) and fix its type to (precision, digits)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, digits).cast(DecimalType(precision, digits))


def exact_mean(total: Column, count: Column) -> Column:
    """Mean as ``cast(sum as double) / count``; NULL when the count is 0.

    Spark's decimal ``avg`` stops at a fixed scale, so the mean is taken from
    the exact decimal sum instead.
    """
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def mean_of_doubles(col: Column | str) -> Column:
    """Aggregate: mean of the non-NULL doubles, summed exactly as ``decimal(38,9)``.

    A floating-point sum depends on the order rows are added in, which would
    let a mean that sits on a rounding half go either way from run to run.
    """
    c = F.col(col) if isinstance(col, str) else col
    return exact_mean(F.sum(c.cast("decimal(38,9)")), F.count(c))


def percent(part: Column, whole: Column, digits: int = 2) -> Column:
    """``100 * part / whole`` as a rounded double; NULL when ``whole`` is 0."""
    return F.when(
        whole > 0,
        round_half_away(F.lit(100.0) * part.cast("double") / whole.cast("double"), digits),
    )


def score_decimal(col: Column | str, limit: float = 1_000_000.0) -> Column:
    """Fixed-point ``decimal(10,4)`` score; a magnitude of ``limit`` or more fails the job.

    The check is explicit so that it fails with or without ANSI mode.
    """
    c = F.col(col) if isinstance(col, str) else col
    rounded = round_half_away(c, 4)
    return F.when(
        F.abs(rounded) >= F.lit(limit),
        F.raise_error(F.concat(F.lit("score out of range for decimal(10,4): "), c.cast("string"))),
    ).otherwise(rounded.cast(DecimalType(10, 4)))


def double_array(values: Sequence[float]) -> Column:
    """A literal ``array<double>`` of finite values, built in one call and folded to a constant.

    Building it element by element would cross the Python-JVM bridge once per value.
    """
    return F.from_json(F.lit(json.dumps([float(v) for v in values])), "array<double>")
