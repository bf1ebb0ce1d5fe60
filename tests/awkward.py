"""Generate small tables from a few problematic values, so that ties and edge cases are common.

All codes, quantities and malformed strings here are synthetic test data.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

NAN, INF = float("nan"), float("inf")

ITEMS = (
    ["A1"] * 6
    + ["B2"] * 3
    + ["a1", "A 1", "A1\t", "A11", "Å😀", 'Q"x,\\', "L\r\nF", " ", ""]
)
WAREHOUSES = ["WH01"] * 6 + ["WH02", "WH02 ", "wh01", "WH09", "BOND.A", ""]
QUANTITIES = [10.0, 10.0, 60.0, 60.5, 510.0, 510.5, 1000.0, 3.0, 0.0, -0.0, -10.0]
QUANTITIES += [None, NAN, INF, -INF]
NUMBER_TEXTS = [
    "10",
    "60",
    "60.5",
    "510",
    "1 000",
    "511",
    "-10",
    "+3",
    ".5",
    "5.",
    "120e-1",
    "7\t",
]
OTHER_TEXTS = [
    "0",
    "-0.0",
    "DC",
    "D C",
    "dc",
    "NaN",
    "5d",
    "1,250",
    "１２",
    "7\xa0",
    "7\n",
    "",
    " ",
]
BAD_DATES = [
    "2024-Jan-32",
    "2023-Feb-29",
    "2024-Sept-05",
    "2024-01-05",
    "Jan-05-2024",
    "",
    " ",
]
FOLDERS = [
    "cleaned_stock_parquet_2024",
    "cleaned_stock_parquet_2025",
    "cleaned_stock_parquet_2024 (2)",
    "Cleaned_stock_parquet_2024",
    "trial",
]
TIMES_OF_DAY = [
    time(0),
    time(11),
    time(12),
    time(12, 0, 0, 1),
    time(22, 30),
    time(23),
    time(23, 0, 1),
]


class _RandomData(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.06 else value

    def codes(self) -> tuple[str, str]:
        return self.choice(ITEMS), self.choice(WAREHOUSES)

    def day(self) -> date:
        """Return a date usually near New Year 2025, else within a day of a planning report cutoff."""
        if self.random() < 0.75:
            return date(2024, 12, 20) + timedelta(days=self.randrange(50))
        days_back = self.choice([0, 89, 120, 180, 300]) + self.randint(-1, 1)
        return date(2025, 1, 31) - timedelta(days=days_back)

    def moment(self) -> datetime:
        day = date(2025, 2, 1) + timedelta(
            days=self.choice([-9, -1, 0, 1, 2, 14, 27, 28])
        )
        minutes = self.choice([0, 0, 0, 5, 20, 59, 60, 61])
        return datetime.combine(day, self.choice(TIMES_OF_DAY)) + timedelta(
            minutes=minutes
        )

    def figure_text(self) -> str | None:
        return self.maybe(self.choice(NUMBER_TEXTS * 3 + OTHER_TEXTS))

    def date_text(self, day: date) -> str | None:
        standard = f"{day:%Y-%b-%d}"
        variants = [
            standard.upper(),
            f" {standard}",
            f"{day:%Y-%B}-{day.day} (late)",
            f"\t{standard}x",
        ]
        malformed = [self.choice(BAD_DATES), f"{day:%y-%b-%d}"]
        return self.maybe(self.choice([standard] * 6 + variants + malformed))

    def price(self) -> Decimal | None:
        return self.maybe(Decimal(self.choice(["0.00", "0.10", "2.50", "9999999.99"])))

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int) -> dict:
    """Generate seeded edge-case tables as arguments for `write_tables`."""
    rng = _RandomData(seed)
    return {
        "sheets": {year: _make_sheet(rng, year) for year in (2021, 2022, 2023)},
        "stock_logs": rng.with_copies([_make_log_row(rng, n) for n in range(1500)]),
        "stock_history": [
            *rng.with_copies(
                [_make_history_row(rng) for _ in range(1500)] + _make_declining_series()
            ),
            *_make_year_old_points(),
        ],
        "balance_changes": rng.with_copies(
            [_make_balance_change(rng, n) for n in range(900)]
        ),
        "export_lines": [_make_export_line(rng, n) for n in range(400)],
        "invoice_lines": [_make_invoice_line(rng, n) for n in range(700)],
        "purchase_lines": _duplicate_with_new_ids(
            [_make_purchase_line(rng, n) for n in range(200)]
        ),
        "item_master": _make_items(rng),
        "warehouse_master": [
            ("WH01", "Main", "north"),
            ("WH02", "Dock", None),
            ("X", None, ""),
        ],
    }


def _make_sheet(rng: _RandomData, year: int) -> list[list]:
    edge_headers = [
        "",
        " ",
        "Unnamed: 4",
        "901",
        "9.5",
        "Q'H`D",
        "WH02 ",
        "wh01",
        "count date",
        "Date set",
    ]
    headers = [rng.choice(["Item", "Unnamed: 0", "Date added"]), "OnOrder"]
    for block in range(9):
        headers += [
            f"WH01.{block}",
            "WH02",
            "BOND.A",
            "BOND.B",
            rng.choice(edge_headers),
            f"Date.{block}",
        ]
    headers += ["WH01.99", "OnHand", "AvgPrice", "Note"]
    days = [
        date(year, 1, 1) + timedelta(days=rng.choice([-1, 0, 9, 40, 364]))
        for _ in headers
    ]
    rows = [
        [rng.maybe(rng.choice(ITEMS))]
        + [
            (
                rng.date_text(day + timedelta(days=rng.random() < 0.4))
                if "Date" in header
                else rng.figure_text()
            )
            for header, day in zip(headers[1:], days)
        ]
        for _ in range(40)
    ]
    return [headers, *rng.with_copies(rows)]


def _make_log_row(rng: _RandomData, log_id: int) -> tuple:
    raw_fields = rng.figure_text(), rng.date_text(rng.day())
    logged_at = rng.moment() - timedelta(days=rng.choice([0, 0, 200]))
    audit = rng.choice([None, None, True, False])
    return (
        log_id,
        *map(rng.maybe, rng.codes()),
        *raw_fields,
        logged_at,
        rng.maybe("note"),
        audit,
    )


def _make_history_row(rng: _RandomData) -> tuple:
    valid_flag = rng.choice(["Y", "N", "", None])
    day = rng.maybe(rng.day())
    return (
        *rng.codes(),
        *rng.choices(QUANTITIES, k=4),
        valid_flag,
        day,
        rng.choice(FOLDERS),
    )


def _make_declining_series() -> list[tuple]:
    """Build a series that rises once and then falls below zero."""
    return [
        ("C3", "WH01", on_hand, 0.0, 0.0, 1.5, "Y", date(2025, 1, day), FOLDERS[1])
        for day, on_hand in [
            (1, 5.0),
            (2, 90.0),
            (3, 90.0),
            (7, 40.5),
            (8, 12.0),
            (20, -1.0),
        ]
    ]


def _make_year_old_points() -> list[tuple]:
    """Build history rows old enough to replay a full year from."""
    return [
        (item, "WH01", on_hand, 0.0, 0.0, 1.5, "Y", date(2024, 1, 31), FOLDERS[0])
        for item, on_hand in [
            ("A1", 60.5),
            ("A1", 3.0),
            ("B2", -10.0),
            ("a1", NAN),
            ("", 1000.0),
        ]
    ]


def _make_balance_change(rng: _RandomData, change_id: int) -> tuple:
    changed_at = rng.moment()
    arrived_at = changed_at + timedelta(hours=rng.choice([0, 0, 1, 11, 500, 1200]))
    state = (
        *rng.choices(QUANTITIES, k=4),
        rng.choice(["Y", "N", None]),
        rng.random() < 0.15,
    )
    return change_id, *rng.codes(), *state, changed_at, arrived_at


def _make_export_line(rng: _RandomData, line_id: int) -> tuple:
    file_names = ["2018.csv", "2019.csv"] * 4 + [
        "2019.CSV",
        "2019.csv\n",
        "２０１９.csv",
        "20191.csv",
    ]
    codes = rng.codes()
    values = [rng.figure_text() for _ in range(4)]
    fields = [*codes, *values, "Y", rng.date_text(rng.day())]
    templates = ["{}"] * 40 + ['"{}"'] * 6 + ['"{},x"', ' "{}"', '"{}', '"{}""x"']
    line = ",".join(rng.choice(templates).format(field or "") for field in fields)
    malformed = [
        "",
        " ",
        f"ItemCode,{line}",
        f"{line},",
        line.replace(",", ";"),
        ",,,,,,,",
    ]
    return line_id, rng.choice(file_names), rng.choice([line] * 20 + malformed)


def _make_invoice_line(rng: _RandomData, line_id: int) -> tuple:
    quantity = rng.choice(
        [-6, 0, 3, 10, 45, 90, 2_000_000_000 if line_id % 50 == 0 else 1]
    )
    return line_id, *map(rng.maybe, rng.codes()), rng.day(), quantity, rng.price()


def _make_purchase_line(rng: _RandomData, line_id: int) -> tuple:
    ordered_on = rng.day()
    due_on, received_on = (
        rng.choice(
            [None, *(ordered_on + timedelta(days=n) for n in (-1, 0, 9, 60, 120, 200))]
        )
        for _ in range(2)
    )
    supplier = rng.choice(["S1", "S1", "s1", None])
    quantity = rng.choice([-5, 0, 4, 30, 200])
    return (
        line_id,
        *rng.codes(),
        supplier,
        ordered_on,
        due_on,
        received_on,
        quantity,
        rng.price(),
    )


def _duplicate_with_new_ids(lines: list[tuple]) -> list[tuple]:
    """Append one or two duplicates of some lines, each with a new ID."""
    duplicates = lines[:20] + lines[:8]
    return lines + [(len(lines) + n, *line[1:]) for n, line in enumerate(duplicates)]


def _make_items(rng: _RandomData) -> list[tuple]:
    successors = {f"R{n}": f"R{n + 1}" for n in range(20)} | {"R20": "A1", "A1": None}
    successors |= {
        "B3": "GONE",
        "b2": "B3",
        "AA1": "AA1",
        "Å": "L1",
        "L1": "L2",
        "L2": "L1",
    }
    return [
        (
            code,
            "name",
            rng.maybe("tea"),
            rng.maybe("S1"),
            rng.choice([None, 0, 6]),
            successor,
        )
        for code, successor in successors.items()
    ]
