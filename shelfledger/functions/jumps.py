"""Threshold-based detection of implausible stock changes (jumps)."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

# Agreed thresholds: absolute change in units, and relative change as a multiple of the prior value.
ABS_JUMP = 500.0
REL_JUMP = 5.0


def abs_change(value: Column, previous: Column) -> Column:
    """Return the absolute change in units."""
    return F.abs(value - previous)


def rel_change(value: Column, previous: Column) -> Column:
    """Return the magnitude of the change relative to ``previous``; null if ``previous`` is 0."""
    return try_divide(abs_change(value, previous), F.abs(previous))


@dataclass(frozen=True)
class JumpRule:
    """Flags a change as a jump if it strictly exceeds the absolute or relative threshold."""

    abs_jump: float = ABS_JUMP
    rel_jump: float = REL_JUMP

    def __post_init__(self) -> None:
        if not (self.abs_jump >= 0 and self.rel_jump >= 0):
            raise ValueError(f"jump thresholds must be 0 or more: {self}")

    def jumps(self, value: Column, previous: Column) -> Column:
        """Test whether the change from ``previous`` to ``value`` exceeds a threshold.

        Returns false if either is null and true if either is NaN. When ``previous`` is 0, only
        the absolute threshold applies.
        """
        change = abs_change(value, previous)
        exceeds_relative = (previous != 0) & (change > self.rel_jump * F.abs(previous))
        return coalesce((change > self.abs_jump) | exceeds_relative, lit(False))

    def is_spike(self, value: Column, previous: Column, following: Column) -> Column:
        """Test whether ``value`` jumps from ``previous`` and ``following`` is back within range."""
        return (
            self.jumps(value, previous)
            & following.isNotNull()
            & ~self.jumps(following, previous)
        )

    def repair(self, value: Column, previous: Column) -> Column:
        """Replace ``value`` with ``previous`` if the change is a jump."""
        return when(self.jumps(value, previous), previous).otherwise(value)


STANDARD_RULE = JumpRule()

# Stricter thresholds, typically used to reprocess a year with too many missed data entry errors.
TIGHT_RULE = JumpRule(abs_jump=200.0, rel_jump=2.0)
