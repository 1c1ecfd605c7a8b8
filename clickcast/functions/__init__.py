"""Column expressions shared by the operators."""

from clickcast.functions.levels import (category_level, good_review_volume, level_ratios,
                                        sales_per_view, score_bucket, score_buckets,
                                        with_category_levels)
from clickcast.functions.time import calendar_flags, with_time_parts

__all__ = ["calendar_flags", "category_level", "good_review_volume", "level_ratios",
           "sales_per_view", "score_bucket", "score_buckets", "with_category_levels",
           "with_time_parts"]
