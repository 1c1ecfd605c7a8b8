"""Categories and properties predicted for a page view: a parser, and how they fit the clicked item.

A prediction is a list of entries parted by ``;``, each a category, a colon
and its properties parted by commas, best first. ``-1`` stands for none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_named(identifier: Column) -> Column:
    return (identifier != "") & (identifier != "-1")


def prediction_entries(prediction: Column) -> Column:
    """Array of (category, properties), one per entry, in order; an entry without a colon names nothing."""
    def parsed(entry: Column) -> Column:
        halves = F.split(entry, ":", 2)
        category, rest = F.get(halves, F.lit(0)), F.get(halves, F.lit(1))
        return F.struct(F.when(rest.isNotNull() & is_named(category), category).alias("category"),
                        F.coalesce(F.filter(F.split(rest, ","), is_named), F.array().cast("array<string>")).alias("properties"))
    return F.transform(F.split(prediction, ";"), parsed)


def predicted_match(clicks: DataFrame) -> DataFrame:
    """``clicks`` with how many categories and properties were predicted, and how they fit the item.

    match_position is the place, from 1, of the first entry whose category is
    in the item's path below the root, or null; matched_properties counts the
    distinct predicted properties that the item has. Identifiers are compared
    as text.
    """
    entries = clicks.withColumn("_entries", prediction_entries(F.col("predict_category_property")))
    path = F.split("item_category_list", ";")
    rows = entries.withColumns({"_categories": F.col("_entries.category"), "_path": F.slice(path, 2, F.size(path)),
                                "_properties": F.array_distinct(F.flatten("_entries.properties"))})
    hits = F.transform("_categories", lambda c: F.coalesce(F.array_contains(F.col("_path"), c), F.lit(False)))
    position = F.array_position(hits, True)
    return rows.withColumns({
        "predicted_categories": F.size(F.array_distinct(F.array_compact("_categories"))).cast("long"),
        "predicted_properties": F.size("_properties").cast("long"),
        "match_position": F.when(position > 0, position).cast("int"),
        "matched_properties": F.size(F.array_intersect("_properties", F.split("item_property_list", ";"))).cast("long"),
    }).drop("_entries", "_categories", "_path", "_properties")
