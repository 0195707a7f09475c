"""Tiered points schedule as column expressions.

Points for an event are the base points for the number of units (cleared
lines) it brings at once, times the tier held before the event. The tier
rises by one every ``units_per_tier`` accumulated units, starting at 1,
without a cap. The step interval shrinks by ``interval_step_ms`` per tier
above the first and never goes below ``min_interval_ms``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Schedule:
    # Base points by units cleared at once: 1 -> 100, 2 -> 300, 3 -> 500, 4 -> 800; any other count earns 0.
    base_points: dict[int, int] = field(default_factory=lambda: {1: 100, 2: 300, 3: 500, 4: 800})
    units_per_tier: int = 10
    start_interval_ms: int = 800
    interval_step_ms: int = 70
    min_interval_ms: int = 100


DEFAULT_SCHEDULE = Schedule()


def base_points(units: Column, schedule: Schedule = DEFAULT_SCHEDULE) -> Column:
    """Base points for a unit count; 0 for counts outside the table."""
    expr = None
    for n, pts in schedule.base_points.items():
        expr = (F.when(units == n, F.lit(pts)) if expr is None else expr.when(units == n, F.lit(pts)))
    return expr.otherwise(F.lit(0)).cast("long")


def tier_of(total_units: Column, schedule: Schedule = DEFAULT_SCHEDULE) -> Column:
    """Tier reached with ``total_units`` accumulated units (1 at zero)."""
    return (F.floor(total_units / F.lit(schedule.units_per_tier)) + F.lit(1)).cast("long")


def points_for(units: Column, total_units: Column, schedule: Schedule = DEFAULT_SCHEDULE) -> Column:
    """Points of an event: base points times the tier held before its units.

    ``total_units`` includes this event's units, so the tier before it is
    computed from ``total_units - units``; no recursion is needed because
    the tier depends on units only, never on the score.
    """
    return base_points(units, schedule) * tier_of(total_units - units, schedule)


def interval_ms(tier: Column, schedule: Schedule = DEFAULT_SCHEDULE) -> Column:
    """Step interval at a tier, floored at the minimum."""
    raw = F.lit(schedule.start_interval_ms) - F.lit(schedule.interval_step_ms) * (tier - F.lit(1))
    return F.greatest(F.lit(schedule.min_interval_ms), raw).cast("long")
