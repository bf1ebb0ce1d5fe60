"""Test the generic operators, mostly against brute-force references. All codes are synthetic."""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate, product

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import asc, desc

from shelfledger.operators.chains import final_successors
from shelfledger.operators.dedup import diff_by_key, deduplicate_by_key, union_all
from shelfledger.operators.joins import (
    MAX_BROADCAST_ROWS,
    asof_join_points,
    prefilter_by_batch_keys,
    salted_lookup_join,
)
from shelfledger.operators.near_match import near_matches
from shelfledger.operators.ranking import with_global_rank
from shelfledger.sources.points import POINTS_SCHEMA
from tests.awkward import NAN
from tests.compare import assert_rows


@pytest.mark.parametrize(
    "descending, expected",
    [
        (True, [("a", NAN, "nan"), (None, 2.0, "y")]),
        (False, [("a", None, "null"), (None, 2.0, "x")]),
    ],
)
def test_deduplication_keeps_one_intact_row_per_key(frame, descending, expected):
    rows = [("a", 5.0, "five"), ("a", NAN, "nan"), ("a", None, "null")]
    tied_rows = [(None, 2.0, "x"), (None, 2.0, "y")]
    df = frame("code string, figure double, note string", rows + tied_rows)
    assert_rows(deduplicate_by_key(df, ["code"], "figure", descending), expected)


def test_union_matches_columns_by_name(frame):
    left = frame("a int, b int", [(1, 2)])
    right = frame("b int, a int", [(2, 1)])
    assert_rows(union_all([left, right]), [(1, 2), (1, 2)])
    with pytest.raises(AnalysisException):
        union_all([left, right.drop("a")])


def test_diff_returns_inserted_updated_and_deleted_rows(frame):
    old = frame(
        "id int, text string", [(1, "same"), (2, "was"), (3, "gone"), (4, None)]
    )
    new = frame("id int, text string", [(1, "same"), (2, None), (4, None), (5, "new")])
    expected = [(2, None, False), (3, "gone", True), (5, "new", False)]
    assert_rows(diff_by_key(old, new, ["id"]), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(frame, how):
    names = {"hot": "H", "rare": "R", "unused": "U"}
    rows = [
        (code, n) for n, code in enumerate(["hot"] * 900 + ["rare", "unlisted", None])
    ]
    lookup = frame("code string, name string", names.items())
    joined = salted_lookup_join(
        frame("code string, id int", rows), lookup, ["code"], "id", how
    )
    expected = [
        (code, n, names.get(code)) for code, n in rows if how == "left" or code in names
    ]
    assert_rows(joined, expected)


def test_prefilter_applies_only_within_broadcast_limit(frame):
    stored = frame("id int", [(1,), (2,)])
    batch = frame("id int", [(2,), (2,)])
    assert_rows(
        prefilter_by_batch_keys(stored, batch, ["id"], MAX_BROADCAST_ROWS), [(2,)]
    )
    assert (
        prefilter_by_batch_keys(stored, batch, ["id"], MAX_BROADCAST_ROWS + 1) is stored
    )


def test_asof_join_matches_linear_search(frame):
    rng = random.Random(0)
    days = [date(2024, 12, 20) + timedelta(days=n) for n in range(25)]
    points = [
        (item, "W", day, rng.random()) for item in "ab" for day in rng.sample(days, 6)
    ]
    events = [
        (n, rng.choice([*"aabc", None]), "W", rng.choice(days)) for n in range(400)
    ]

    def find_previous_point(item: str, day: date) -> tuple:
        earlier = [point[2:] for point in points if point[0] == item and point[2] < day]
        return max(earlier, default=(None, None))

    events_df = frame("id int, ItemCode string, WhsCode string, day date", events)
    joined = asof_join_points(events_df, frame(POINTS_SCHEMA, points), "day", "id")
    expected = [(n, *find_previous_point(item, day)) for n, item, _, day in events]
    assert_rows(joined.select("id", "point_date", "point_value"), expected)


def test_ranks_and_running_sums_continue_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(300).selectExpr(
        "id", "CAST(id % 37 / 100 AS decimal(12,2)) AS amount"
    )
    ranked = with_global_rank(df, [desc("amount"), asc("id")], amount="amount")

    ids = sorted(range(300), key=lambda n: (-(n % 37), n))
    amounts = [Decimal(n % 37) / 100 for n in ids]
    prefix_sums = accumulate(amounts, initial=0)
    assert_rows(
        ranked, zip(ids, amounts, range(1, 301), prefix_sums, [sum(amounts)] * 300)
    )


def test_near_matches_agree_with_pairwise_comparison(frame):
    def is_within_one_edit(a: str, b: str) -> bool:
        a, b = sorted((a.upper(), b.upper()), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        return any(a == b[:n] + b[n + 1 :] for n in range(len(b)))

    codes = ["".join(code) for n in range(5) for code in product("aAb😀", repeat=n)]
    known = random.Random(0).sample([code for code in codes if len(code) < 4], 30)
    codes.append("a pasted note " * 50)
    matches = {
        code: [other for other in known if is_within_one_edit(code, other)]
        for code in codes
    }

    actual = near_matches(
        frame("code string", zip(codes)), frame("code string", zip(known)), "code"
    )
    assert_rows(
        actual,
        [(code, len(hits), min(hits, default=None)) for code, hits in matches.items()],
    )


def test_final_successors_match_iterative_traversal(frame):
    rng = random.Random(0)
    links = {
        f"n{n}": rng.choice([None, *[f"n{rng.randrange(165)}"] * 9]) for n in range(150)
    }
    links |= {f"long{n}": f"long{n + 1}" for n in range(70)} | {"long70": None}
    links |= {
        "into": "ring1",
        "ring1": "ring2",
        "ring2": "ring1",
        "self": "self",
        "out": "gone",
    }

    def traverse_chain(start: str) -> tuple:
        code, hops = start, 0
        while links.get(code) and hops <= len(links):
            code, hops = links[code], hops + 1
        if hops > len(links):
            return start, None, None, "loop"
        status = "replaced" if hops else "current"
        return start, code, hops, status if code in links else "unlisted"

    items = frame("ItemCode string, replaced_by string", links.items())
    assert_rows(final_successors(items), map(traverse_chain, links))


def test_final_successors_resolve_very_long_chain(spark):
    link_exprs = ["string(id) AS ItemCode", "string(nullif(id - 1, -1)) AS replaced_by"]
    successors = final_successors(spark.range(40_000).selectExpr(*link_exprs))
    assert (
        successors.filter("final_code = '0' AND hops = int(ItemCode)").count() == 40_000
    )
