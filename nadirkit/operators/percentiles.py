"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nadirkit.operators.joins import KeySalter, lookup_join
from nadirkit.session import materialize


def exact_percentiles(
    df: DataFrame,
    key: str,
    value_col: str,
    percentiles: Sequence[int],
    aggregates: Sequence[Column] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Group by ``key`` and compute ``aggregates`` plus two columns per percentile.

    For example, ``p50`` is the smallest value with at least 50% of the non-null values at or below
    it, and ``above_p50`` the smallest with more than 50%; their mean is the conventional median.

    The first pass uses approximate percentiles to find lower and upper bounds, separated by a small
    multiple of ``1 / accuracy`` of the group's rows. The second pass reduces out-of-bounds values
    to counts before the shuffle, so only the narrow range between the bounds is sorted.
    """
    df = materialize(df, "values")
    margin = 5 / accuracy
    quantile_bounds = [
        min(1.0, max(0.0, p / 100 + offset))
        for p in percentiles
        for offset in (-margin, margin)
    ]
    approx_bounds = F.percentile_approx(value_col, quantile_bounds, accuracy).alias(
        "ends"
    )
    value_count = F.count(value_col).alias("n_values")
    group_stats = materialize(
        df.groupBy(key).agg(approx_bounds, value_count, *aggregates), "brackets"
    )

    clamped_sql = ", ".join(
        f"""struct({p} AS percent,
                   CASE WHEN {value_col} < ends[{2 * i}] THEN double('-inf')
                        WHEN {value_col} > ends[{2 * i + 1}] THEN double('inf')
                        ELSE {value_col} END AS level)"""
        for i, p in enumerate(percentiles)
    )
    salter = KeySalter(group_stats, key, count="n_values")
    salted_df = salter.spread(df.filter(F.isnotnull(value_col)))
    histogram = (
        lookup_join(
            salted_df, salter.repeat(group_stats.select(key, "ends")), [key, "salt"]
        )
        .selectExpr(key, f"inline(array({clamped_sql}))")
        .groupBy(key, "percent", "level")
        .count()
        .repartition(key)
    )
    window = Window.partitionBy(key, "percent")
    cumulative_count = F.sum("count").over(window.orderBy("level"))
    total = F.sum("count").over(window)
    ranked_df = histogram.withColumn(
        "surplus", cumulative_count * 100 - total * F.col("percent")
    )
    percentile_exprs = (
        F.expr(
            f"min(level) FILTER (WHERE percent = {p} AND surplus {operator} 0) AS {prefix}p{p}"
        )
        for p in percentiles
        for prefix, operator in (("", ">="), ("above_", ">"))
    )
    return lookup_join(
        group_stats.drop("ends", "n_values"),
        ranked_df.groupBy(key).agg(*percentile_exprs),
        [key],
        "left",
    )
