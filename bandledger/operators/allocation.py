"""Proportional allocation of a parent's amount across the categories of its child rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def allocate_by_child_share(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    category_col: str,
    default_category: str,
) -> DataFrame:
    """Expand each parent into one row per child category.

    Adds ``category_col``, ``children`` (child count in the category), ``share`` (fraction of the
    parent's children) and ``categories`` (the parent's category count). A parent without children
    gets ``default_category`` with share 1, so a parent's shares always sum to 1. Children without a
    parent are dropped.

    Children are pre-aggregated before the shuffle, so a skewed parent costs one row per category.
    """
    parent_window = Window.partitionBy(key)
    shares = (
        children.groupBy(key, category_col)
        .agg(F.count("*").alias("children"))
        .withColumns(
            {
                "share": F.col("children") / F.sum("children").over(parent_window),
                "categories": F.count("*").over(parent_window),
            }
        )
    )
    return parents.join(shares, key, "left").fillna(
        {category_col: default_category, "children": 0, "share": 1.0, "categories": 1}
    )
