"""Builders for synthetic input rows, used in tests with hand-computed expected results."""

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import count

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)

_ids = count(1)


def day(n: int | None) -> date | None:
    """Return the date ``n`` days after Friday 31 January 2025, the default report date."""
    return None if n is None else date(2025, 1, 31) + timedelta(days=n)


def moment(n: int, *time_parts: int) -> datetime:
    return datetime.combine(day(n), time(*time_parts))


def point(
    item: str, day_offset: int, on_hand: float | None, whs: str = "W", **extra_cols
) -> dict:
    return {
        "itemcode": item,
        "whscode": whs,
        "recorddate": day(day_offset),
        "onhand": on_hand,
    } | extra_cols


def points(item: str, quantities: list[float]) -> list[dict]:
    """Build one stock history row per day, starting on day 1."""
    return [point(item, n, on_hand) for n, on_hand in enumerate(quantities, start=1)]


def log_row(item: str, day_offset: int, on_hand: object, logged: int = 0) -> tuple:
    return (
        next(_ids),
        item,
        "W",
        str(on_hand),
        f"{day(day_offset):%Y-%b-%d}",
        moment(logged, 9),
    )


def readings(item: str, quantities: list) -> list[tuple]:
    """Build one stock log row per day, starting on day 1."""
    return [log_row(item, n, on_hand) for n, on_hand in enumerate(quantities, start=1)]


def sale_row(
    item: str, day_offset: int, quantity: int, whs: str = "W", price: int = 1
) -> tuple:
    return next(_ids), item, whs, day(day_offset), quantity, Decimal(price)


def order(
    item: str, quantity: int, placed=-100, due=None, received=None, whs: str = "W"
) -> tuple:
    return next(_ids), item, whs, "S", day(placed), day(due), day(received), quantity


def change(
    item: str, changed_at: datetime, on_hand: float, arrived: datetime | None = None
) -> tuple:
    return (
        next(_ids),
        item,
        "W",
        on_hand,
        0.0,
        0.0,
        0.0,
        "Y",
        False,
        changed_at,
        arrived or changed_at,
    )
