"""Deduplication, top-N and row numbering without shuffling a whole group or table to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortroom.common.scratch import materialize
from sortroom.functions.expressions import collection_literal


def get_latest_per_key(df: DataFrame, key: Sequence[str], version: Column) -> DataFrame:
    """Return the row with the highest `version` per key, aggregating before the shuffle."""
    payload = F.struct(*(name for name in df.columns if name not in key))
    return (
        df.groupBy(*key)
        .agg(F.max_by(payload, version).alias("row"))
        .select(*key, "row.*")
    )


def descending_sort_key(column: Column | str) -> Column:
    """Return a key that reverses an integer's sort order. Unlike negation, this cannot overflow."""
    return F.bitwise_not(column)


def top_n_per_group(
    df: DataFrame,
    group: str,
    order_by: Sequence[Column | str],
    limit: int,
    place: str = "place",
) -> DataFrame:
    """Return the top `limit` rows of each group, with their 1-based rank in the `place` column.

    Spark applies the limit in each task before the shuffle, so large groups shuffle few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(group).orderBy(*order_by))
    return df.withColumn(place, row_number).filter(F.col(place) <= limit)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in the given sort order.

    The rows are range-partitioned, sorted and materialized, which fixes the partition boundaries.
    A row's number is its position in its partition plus the row counts of all earlier partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "range_no": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    stats = sorted(
        sorted_df.groupBy("range_no").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (stats[-1].range_no + 1 if stats else 0)
    next_row_number = 1
    for partition_id, first_id, n_rows in stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += n_rows
    offset = F.get(collection_literal(offsets, "array<long>"), "range_no")
    return sorted_df.withColumn(output_col, F.col(output_col) + offset).drop("range_no")
