"""Rule checks on delivered rows, with quarantine.

Each rule is a boolean column that is true when the row breaks it (a null
input breaks every rule that reads it). Rows breaking none go on unchanged;
the others are quarantined with the names of the broken rules, in rule order.
Everything is one projection, so validation adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spruce.functions.dates import parse_date

# Accident severities, in the feed's own spelling.
SEVERITIES = ("Slight", "Serious", "Fatal")
# Posted speed limits in miles per hour.
SPEED_LIMITS = (20, 30, 40, 50, 60, 70)
_TIME_24H = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]$"


def _broken(test: Column) -> Column:
    """True unless ``test`` is true (null counts as broken)."""
    return ~F.coalesce(test, F.lit(False))


def accident_rules(date_text: str = "date") -> list[tuple[str, Column]]:
    d = parse_date(F.col(date_text))
    bad_date = _broken(F.year(d) == F.col("accident_year"))
    weekday = F.date_format(d, "EEEE")
    return [
        ("bad_date", bad_date),
        ("bad_weekday", ~bad_date & _broken(F.col("day_of_week") == weekday)),
        ("bad_time", _broken(F.col("time").rlike(_TIME_24H))),
        ("bad_severity", _broken(F.col("accident_severity").isin(list(SEVERITIES)))),
        ("bad_speed", _broken(F.col("speed_limit").isin(list(SPEED_LIMITS)))),
        (
            "bad_count",
            _broken((F.col("number_of_vehicles") >= 1) & (F.col("number_of_casualties") >= 1)),
        ),
    ]


def validate(df: DataFrame, rules: Sequence[tuple[str, Column]], keep: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass every rule and quarantined rows
    ``(*keep, reasons)``."""
    reasons = F.concat_ws(",", *[F.when(test, F.lit(name)) for name, test in rules])
    any_broken = F.lit(False)
    for _, test in rules:
        any_broken = any_broken | test
    valid = df.where(~any_broken)
    quarantined = df.where(any_broken).select(*[F.col(c) for c in keep], reasons.alias("reasons"))
    return valid, quarantined


def validate_accidents(delivered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate delivered accident rows (``date`` still as text)."""
    return validate(delivered, accident_rules(), ["accident_index", "received_at"])
