"""Dataset constants for the click log, gathered in one place.

The log covers eight local days (day 31 of one month and days 1 to 7 of the
next) in UTC+8. Day 7 is the target day; its clicks from 12:00 carry no label
and are the rows to score.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ClickLogConfig:
    # Local time is a fixed offset from UTC, independent of the session zone.
    utc_offset_seconds: int = 8 * 3600
    # Day of month of the target day, and the labelled day kept out of training.
    target_day: int = 7
    excluded_train_day: int = 6
    # Morning cutoff (local hour) of the leave-hour-out conversion rates.
    rate_cutoff_hour: int = 12
    # Sample weights of training rows on and off the target day.
    target_day_weight: float = 1.0
    other_day_weight: float = 0.8
    # First and last epoch second of the log.
    span_start: int = 1535644800
    span_end: int = 1536335999
    # History days used by the target-day rate encodings (days before day 7).
    history_days: tuple[int, ...] = (31, 1, 2, 3, 4, 5, 6)
    # Seed of the reproducible row order.
    shuffle_seed: int = 12
    # Boosted-tree settings.
    model: "ModelParams" = field(default_factory=lambda: ModelParams())


@dataclass(frozen=True)
class ModelParams:
    rounds: int = 3000
    max_depth: int = 5
    step_size: float = 0.03
    subsampling_rate: float = 0.7
    feature_subset: float = 0.7
    seed: int = 0
    max_bins: int = 32
    checkpoint_interval: int = 10
    # Value that stands in for missing feature values.
    missing_value: float = -1.0


DEFAULT_CONFIG = ClickLogConfig()
