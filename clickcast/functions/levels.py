"""Scalar column transforms over item, user and shop attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def category_level(path: Column, level: int) -> Column:
    """Category id ``level`` steps below the root of a ``root;first;second`` path.

    ``get`` returns null past the end of the array, and ``try_cast`` keeps a
    non-numeric element null instead of failing the job.
    """
    return F.get(F.split(path, ";"), level).try_cast("bigint")


def with_category_levels(df: DataFrame, path_col: str = "item_category_list") -> DataFrame:
    """Add first_category and second_category (null when absent)."""
    path = F.col(path_col)
    return df.withColumns({
        "first_category": category_level(path, 1),
        "second_category": category_level(path, 2),
    })


def sales_per_view(sales: Column, pv_level: Column) -> Column:
    """Sales level per (page-view level + 1); null when that divisor is 0."""
    return F.try_divide(sales.cast("double"), (pv_level + 1).cast("double"))


def ratio_unless_unknown(numerator: Column, denominator: Column, sales: Column) -> Column:
    """A ratio that is -1 when the sales level is unknown and null on a zero divisor."""
    return (F.when(sales == -1, F.lit(-1.0))
            .otherwise(F.try_divide(numerator.cast("double"), denominator.cast("double"))))


def level_ratios(df: DataFrame) -> DataFrame:
    """Add price_sale_rate = price / sales and sale_star_rate = sales / shop star."""
    sales = F.col("item_sales_level")
    return df.withColumns({
        "price_sale_rate": ratio_unless_unknown(F.col("item_price_level"), sales, sales),
        "sale_star_rate": ratio_unless_unknown(sales, F.col("shop_star_level"), sales),
    })


# Lower edges of score buckets 0 to 9 (0.95 in steps of 0.005), written as
# literals so each edge is the double nearest the decimal value.
SCORE_BUCKET_EDGES = [0.95, 0.955, 0.96, 0.965, 0.97, 0.975, 0.98, 0.985, 0.99, 0.995]


def score_bucket(value: Column) -> Column:
    """Bucket a shop rate or score: 1 -> 10; edges 0.95..0.995 -> 0..9; -1 -> -1.

    Values above 1 fall in bucket 9; other values below 0.95 give null.
    """
    expr = F.when(value == 1.0, F.lit(10))
    for k in range(len(SCORE_BUCKET_EDGES) - 1, -1, -1):
        expr = expr.when(value >= F.lit(SCORE_BUCKET_EDGES[k]), F.lit(k))
    return expr.when(value == -1.0, F.lit(-1)).cast("int")


SHOP_SCORE_COLUMNS = ["shop_review_positive_rate", "shop_score_service",
                      "shop_score_delivery", "shop_score_description"]


def score_buckets(df: DataFrame, columns=SHOP_SCORE_COLUMNS) -> DataFrame:
    return df.withColumns({f"{c}_bucket": score_bucket(F.col(c)) for c in columns})


def good_review_volume(df: DataFrame) -> DataFrame:
    """good_review_num = sales level x positive review rate, on raw values."""
    return df.withColumn("good_review_num",
                         F.col("item_sales_level").cast("double") * F.col("shop_review_positive_rate"))
