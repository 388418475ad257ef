"""Rounding helpers and mean aggregations that are deterministic regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def round_to(value: Column | str, digits: int) -> Column:
    """Round a stored value using its decimal representation, with ties away from zero (HALF_UP)."""
    return F.round(value, digits)


def round_computed(value: Column, digits: int) -> Column:
    """Round a computed value without decimal conversion, assuming there are no exact ties."""
    scale = 10.0**digits
    return F.rint(value * scale) / scale + 0.0


def partial_mean_aggs(column: str) -> list[Column]:
    """Return partial aggregates of ``column`` for ``rounded_mean``, mergeable with ``sum``.

    Floating-point summation is order-dependent, which can change how a mean rounds at a tie.
    Values with up to six decimal places are therefore summed exactly, in two integer accumulators
    that can hold trillions of rows without overflow. Values with higher precision or a magnitude
    of 1e8 or more are summed in a floating-point remainder.
    """
    scaled = f"rint({column} * 1e6)"
    is_exact = f"abs({column}) < 1e8 AND {scaled} / 1e6 = {column}"
    aggs = {
        "n": f"count({column})",
        "units": f"sum(if({is_exact}, bigint({scaled}) DIV 1000000, 0))",
        "millionths": f"sum(if({is_exact}, bigint({scaled}) % 1000000, 0))",
        "remainder": f"sum(if({is_exact}, NULL, {column}))",
    }
    return [F.expr(agg).alias(f"{column}_{suffix}") for suffix, agg in aggs.items()]


def merge_partial_mean_aggs(column: str) -> list[Column]:
    """Return aggregates that merge the ``partial_mean_aggs`` of several groups."""
    names = (
        f"{column}_{suffix}" for suffix in ("n", "units", "millionths", "remainder")
    )
    return [F.sum(name).alias(name) for name in names]


def rounded_mean(column: str) -> Column:
    """Compute the mean from ``partial_mean_aggs`` to one decimal (HALF_UP), or null if empty."""
    n = f"{column}_n"
    remainder = f"{column}_remainder"
    total = f"(CAST({column}_units AS DECIMAL(20)) * 1000000 + {column}_millionths)"
    tenths = f"(abs({total}) + {n} * 50000) DIV ({n} * 100000)"
    return F.expr(f"""CASE WHEN {n} = 0 THEN NULL
                 WHEN {remainder} IS NULL THEN if({total} < 0, -1, 1) * ({tenths}) / 1e1
                 ELSE round((double({total}) / 1e6 + {remainder}) / {n}, 1) END""")
