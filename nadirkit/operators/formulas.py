"""Helpers for evaluating long chains of SQL expressions as ordinary projections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def with_derived_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add one column per SQL expression. Each expression may reference the ones before it."""
    if collisions := {name.lower() for name in rows.columns} & set(expressions):
        raise ValueError(
            f"Rename the input columns {sorted(collisions)}; formulas use these names."
        )
    return rows.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in expressions.items())
    )


def select_with_pushdown_barrier(
    rows: DataFrame, outputs: Sequence[str], passthrough: Sequence[str] | None = None
) -> DataFrame:
    """Select ``passthrough`` (default: all other columns) and ``outputs``, evaluated exactly once.

    Spark pushes a downstream filter below a projection by inlining its expressions into the
    predicate. In an iterative calculation the predicate then doubles with each step, and JSON is
    reparsed for each reference. A single-row generator blocks that pushdown, while filters on
    ``passthrough`` still reach the scan. It also starts a new codegen method, which keeps each
    method small enough for the JVM to compile.
    """
    if passthrough is None:
        passthrough = [name for name in rows.columns if name not in outputs]
    generator = f"inline(array(struct({', '.join(f'`{name}`' for name in outputs)})))"
    return rows.selectExpr(*(f"`{name}`" for name in passthrough), generator)


def stage(
    rows: DataFrame, passthrough: Sequence[str], outputs: str, /, **expressions: str
) -> DataFrame:
    """Evaluate ``expressions`` and select only ``passthrough`` and the space-separated ``outputs``."""
    return select_with_pushdown_barrier(
        with_derived_columns(rows, **expressions), outputs.split(), passthrough
    )
