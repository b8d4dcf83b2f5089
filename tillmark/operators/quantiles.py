"""Exact percentile cut-offs that, unlike `percentile`, never collect a column's values in one task.

An interpolated percentile lies between two adjacent values of the sorted column. A value is
therefore above the percentile exactly when it is above the lower neighbour, and below it exactly
when it is below the upper one. Comparing with a neighbour needs no interpolation and avoids
floating-point error.
"""

from collections.abc import Sequence
from decimal import Decimal
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.operators.ordering import with_running_total


def percentile_cuts(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Sequence[float],
    by: Sequence[str] = (),
    neighbour: Literal["lower", "upper"] = "lower",
    few_values: bool = False,
) -> DataFrame:
    """Return one row per group, with a `<column>_cuts` array holding one cut-off per quantile.

    Nulls are ignored. Set `few_values` for columns known to have low cardinality within a group,
    such as day counts; their cumulative counts are then computed with a regular window.
    """
    group_keys = [*by, "_column"]
    histogram = (
        df.unpivot(list(by), list(columns), "_column", "_value")
        .filter(F.col("_value").isNotNull())
        .groupBy(*group_keys, "_value")
        .count()
    )
    if few_values:
        group_window = Window.partitionBy(*group_keys)
        cumulative_counts = histogram.withColumns(
            {
                "running_total": F.sum("count").over(group_window.orderBy("_value")),
                "group_total": F.sum("count").over(group_window),
            }
        )
    else:
        cumulative_counts = with_running_total(
            histogram, "count", [F.col("_value")], group_keys
        )

    round_index = F.floor if neighbour == "lower" else F.ceil
    last_index = F.col("group_total") - 1
    conditions = [
        F.col("running_total") > round_index(last_index * F.lit(Decimal(str(quantile))))
        for quantile in quantiles
    ]
    cutoff_arrays = []
    for column in columns:
        value = F.when(F.col("_column") == column, F.col("_value"))
        cutoffs = [F.min(F.when(condition, value)) for condition in conditions]
        cutoff_arrays.append(F.array(*cutoffs).alias(f"{column}_cuts"))
    return cumulative_counts.groupBy(*by).agg(*cutoff_arrays)
