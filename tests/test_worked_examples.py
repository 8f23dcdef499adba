"""Check queries on small synthetic inputs against hand-calculated expected results."""

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations_with_replacement, product

import pyarrow.parquet as pq
import pytest
from pytest import approx

from barledger import schemas
from barledger.named_queries import named_queries
from tests.support import make_arrow_table, landed, rows_of, stored, utc

EARLIER, LATER = "2023-07-10", "2023-07-20"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given tables; all other tables are empty."""

    def run_query(query_name, *columns, **tables):
        for table_name, schema in schemas.TABLE_SCHEMAS.items():
            arrow_table = make_arrow_table(tables.get(table_name, []), schema)
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        return rows_of(named_queries()[query_name](spark, str(tmp_path)), *columns)

    return run_query


def july_date(day):
    return date(2023, 7, 1) + timedelta(days=day - 1)


def july_timestamp(day):
    return datetime.fromisoformat(f"{july_date(day)} 04:00")


def bar(day, close, openn="10", snapshot="2023-07-28", **overrides):
    return stored(
        snapshot, str(july_date(day)), openn=str(openn), close=str(close), **overrides
    )


def sessions(exchange, *days):
    return [{"exchange": exchange, "trade_day": july_date(day)} for day in days]


def page(response_id, owner, *elements, **overrides):
    defaults = {
        "crawl_id": 1,
        "page": 1,
        "status": 200,
        "fetched_at": utc("2023-07-28 06:00"),
    }
    body = json.dumps(elements)
    return {
        "response_id": response_id,
        "owner": owner,
        "body": body,
        **defaults,
        **overrides,
    }


def make_repo(repo_id, owner, name, **overrides):
    return {"id": repo_id, "owner": owner, "project_name": name, **overrides}


def test_explain_rescalings(run):
    cases = {
        "BOTH": ("49", {"s": 2.0, "d": 2.0}, "split"),
        "CENT": ("91", {"d": 0.01}, "unexplained"),
        "PAID": ("95", {"d": 5.0}, "dividend"),
        "SHORT": ("46", {"s": 2.0}, "unexplained"),
        "SPLIT": ("50", {"s": 2.0}, "split"),
    }
    snapshots, raw = [], []
    for ticker, (close, action, _) in cases.items():
        snapshots += [bar(3, 100, snapshot=EARLIER, ticker=ticker)]
        snapshots += [bar(3, close, snapshot=LATER, ticker=ticker)]
        raw += [landed(len(raw), "2023-07-13", ticker=ticker, close=100.0)]
        raw += [landed(len(raw), "2023-07-14", ticker=ticker, **action)]
    actual = run(
        "explain_rescalings",
        "ticker",
        "cause",
        price_snapshots=snapshots,
        raw_prices=raw,
    )
    assert actual == [(ticker, cause) for ticker, (_, _, cause) in cases.items()]


def test_corporate_action_on_process_date_explains_only_one_rescaling(run):
    snapshots = [bar(3, 100, snapshot=EARLIER), bar(3, 50, snapshot=LATER), bar(3, 25)]
    tables = {"price_snapshots": snapshots, "raw_prices": [landed(1, LATER, s=2.0)]}
    actual = run("explain_rescalings", "process_date", "cause", **tables)
    assert actual == [(LATER, "unexplained"), ("2023-07-28", "split")]


def test_vanished_repos(run):
    repos = [
        *[
            make_repo(1, "ada", "kept"),
            make_repo(2, "ada", "text-id"),
            make_repo(3, "ada", "old", url="u"),
        ],
        *[
            make_repo(4, "ada", "gone"),
            make_repo(5, "ada", "moved"),
            make_repo(6, "bob", "x"),
            make_repo(7, "cy", "x"),
        ],
    ]
    responses = [
        page(
            1,
            "ada",
            {"id": 1},
            {"id": "2", "name": "text-id"},
            {"name": "new", "html_url": "u"},
        ),
        page(2, "bob", {"id": 5}, None),
        page(3, "cy", has_next=True),
    ]
    actual = run(
        "vanished_repos",
        "id",
        "fate",
        "new_owner",
        repos=repos,
        repo_responses=responses,
    )
    assert actual == [(4, "gone", None), (5, "moved", "bob"), (6, "uncertain", None)]


def test_find_broken_fetches(run):
    fetched_days = {
        "FULL": [24, 25, 26],
        "CUT": [24, 25],
        "NEW": [26],
        "NOWHERE": [24],
        "UNKNOWN": [25],
    }
    raw = [
        landed(0, str(july_date(day)), ticker=ticker)
        for ticker in fetched_days
        for day in fetched_days[ticker]
    ]
    tickers = [
        *({"ticker": ticker, "exchange": "X"} for ticker in ("FULL", "CUT")),
        {"ticker": "NEW", "exchange": "X", "listed_on": july_date(26)},
        {"ticker": "NOWHERE", "exchange": "closed down"},
    ]
    days = sessions("X", 24, 25, 26, 28) + sessions("Y", 24, 25, 25, 27)
    columns = "ticker", "expected_sessions", "fetched_sessions"
    actual = run(
        "find_broken_fetches",
        *columns,
        raw_prices=raw,
        tickers=tickers,
        trading_days=days,
    )
    assert actual == [("CUT", 3, 2), ("NOWHERE", 2, 1), ("UNKNOWN", 2, 1)]


def test_release_checked_prices(run):
    closes = {"CUT": 11.0, "FINE": 11.0, "NEW": 11.0, "SPLIT": 5.5, "UNIT": 1100.0}
    raw = [
        landed(
            day,
            str(july_date(day)),
            ticker=ticker,
            close=close,
            s={("SPLIT", 27): 2}.get((ticker, day)),
        )
        for ticker, close in closes.items()
        for day in ([3] if ticker == "CUT" else [3, 27])
    ] + [landed(0, None, ticker="NONE")]
    snapshots = [
        bar(3, 11, snapshot=snapshot, ticker=ticker)
        for ticker in ("CUT", "FINE", "SPLIT", "UNIT")
        for snapshot in (LATER, "2023-07-28")
    ]
    tables = {
        "raw_prices": raw,
        "price_snapshots": snapshots,
        "trading_days": sessions("X", 3, 27),
    }
    assert run("release_checked_prices", **tables) == [
        ("CUT", False, "truncated_fetch", 1, 1),
        ("FINE", True, "", 2, 2),
        ("NEW", True, "", 2, 2),
        ("NONE", False, "no_rows,truncated_fetch", 0, 0),
        ("SPLIT", True, "", 2, 2),
        ("UNIT", False, "unexplained_rescaling", 2, 1),
    ]


def test_review_account_list(run):
    owners = [{"owner": owner} for owner in ("Ada ", "ada", "bob", "bob", "cy", "di")]
    responses = [
        page(1, "ada"),
        page(2, "bob"),
        page(3, "cy", status=404),
        page(4, "eve"),
    ]
    assert run("review_account_list", repo_owners=owners, repo_responses=responses) == [
        ("Ada ", 1, "misspelt", "ada"),
        ("ada", 1, "ok", None),
        ("bob", 2, "repeated", None),
        ("cy", 1, "not_found", None),
        ("di", 1, "unanswered", None),
        ("eve", 0, "unlisted", None),
    ]


def test_diff_snapshots(run):
    earlier = [bar(day, 10, snapshot=EARLIER) for day in (3, 4, 5)]
    later = [
        bar(day, close, snapshot=LATER)
        for day, close in [(4, 9), (4, 10), (5, 12), (6, 7)]
    ]
    assert run(
        "diff_snapshots", price_snapshots=[*earlier, *later, bar(3, 1, snapshot=None)]
    ) == [
        ("AAA", LATER, july_timestamp(3), EARLIER, "removed", 10, None),
        ("AAA", LATER, july_timestamp(5), EARLIER, "changed", 10, 12),
        ("AAA", LATER, july_timestamp(6), EARLIER, "added", None, 7),
    ]


def test_splice_price_history(run):
    earlier = [
        bar(day, close, snapshot=EARLIER)
        for day, close in [(3, 80), (4, 100), (5, 100)]
    ]
    later = [
        bar(4, 50, snapshot=LATER),
        bar(5, 25, snapshot=LATER),
        bar(6, 0, snapshot=LATER),
    ]
    actual = run(
        "splice_price_history",
        "date",
        "adjusted_close",
        price_snapshots=earlier + later,
    )
    assert actual == [
        (july_timestamp(3), 80 * (0.5 + 0.25) / 2),
        (july_timestamp(4), 50),
        (july_timestamp(5), 25),
    ]


def test_prices_as_of_requests(run):
    snapshots = [bar(10, 1, snapshot=EARLIER), bar(11, 2, snapshot=EARLIER)]
    snapshots += [bar(3, 3, snapshot=LATER)]
    requests = [
        {
            "run_id": run_id,
            "ticker": "AAA",
            "process_date": raw_date,
            "triggered_at": utc(LATER),
        }
        for run_id, raw_date in enumerate(
            ["2023-7-9", "2023-07-10", "2023-07-19", "", "2023-02-30"]
        )
    ]
    tables = {"price_snapshots": snapshots, "run_parameters": requests}
    actual = run("prices_as_of_requests", "run_id", "close", **tables)
    assert actual == [(0, None), (1, 1), (2, 2), (3, 3), (4, None)]


def test_assemble_paged_listings(run):
    responses = [
        page(1, "ada", {"id": 9}, has_next=True),
        page(2, "ada", {"id": 1, "name": "first"}, has_next=True),
        page(
            3,
            "ada",
            {"id": 1, "name": "slid"},
            {"id": 2, "name": 7},
            {"id": "3"},
            page=2,
        ),
        page(4, "ada", {"id": 4}, page=3),
        page(5, "ada", {"id": 5}, has_next=True, crawl_id=2),
    ]
    actual = run("assemble_paged_listings", repo_responses=responses)
    assert actual == [("ada", 1, 1, 1, "first"), ("ada", 2, 1, 2, None)]


def test_missing_trading_days(run):
    actual = run(
        "missing_trading_days",
        price_snapshots=[
            bar(20, 1),
            bar(25, 1, snapshot=None),
            bar(28, 1) | {"close": None},
        ],
        tickers=[{"ticker": "AAA", "exchange": "X", "listed_on": july_date(20)}],
        trading_days=sessions("X", 19, 20, 21, 24, 25, 28, 31),
    )
    assert actual == [
        ("AAA", july_date(21), july_date(24), 2, False),
        ("AAA", july_date(28), july_date(28), 1, True),
    ]


def test_fill_price_gaps(run):
    actual = run(
        "fill_price_gaps",
        "trade_day",
        "close",
        "filled",
        price_snapshots=[bar(4, 1), bar(8, 2), stored(LATER, "9999-12-31")],
        tickers=[{"ticker": "AAA", "exchange": "X"}],
        trading_days=sessions("X", 3, 4, 5, 10, 10),
    )
    assert actual == [
        (july_date(4), 1, False),
        (july_date(5), 1, True),
        (july_date(10), 2, True),
    ]


def test_audit_snapshots(run):
    rows = [
        bar(28, 11),
        bar(28, 11, difference=Decimal(2)),
        bar(29, 11),
        bar(3, 11, date=None),
    ]
    actual = run("audit_snapshots", price_snapshots=rows)
    assert actual == [
        ("AAA", "2023-07-28", 4, july_timestamp(28), july_timestamp(29), 1, 1, 1, 1)
    ]


def test_count_duplicate_bars(run):
    raw = [
        *[landed(1, close=0.0), landed(1, close=0.0), landed(2, close=-0.0)],
        *[landed(3, EARLIER, close=math.nan), landed(4, EARLIER, close=math.nan)],
        *[landed(5, None), landed(6, None, close=None)],
    ]
    assert run("count_duplicate_bars", raw_prices=raw) == [
        (july_date(28), "AAA", 7, 6, 3, 1)
    ]


def test_bar_conflicts_use_null_safe_price_comparison(run):
    prices = [
        ("null", None),
        ("nan", math.nan),
        ("zero", 0.0),
        ("zero", -0.0),
        ("inf", math.inf),
    ]
    raw, expected = [], {}
    for case_id, pair in enumerate(
        combinations_with_replacement(product(prices, prices), 2)
    ):
        for (_, open_price), (_, close_price) in pair:
            raw.append(
                landed(
                    len(raw), ticker=str(case_id), open=open_price, close=close_price
                )
            )
        expected[str(case_id)] = (
            len(
                {
                    (open_label, close_label)
                    for (open_label, _), (close_label, _) in pair
                }
            )
            - 1
        )
    actual = run("count_duplicate_bars", "ticker", "conflicting_dates", raw_prices=raw)
    assert dict(actual) == expected


def test_count_duplicate_bars_with_null_keys_reused_ids_and_empty_input(run):
    assert run("count_duplicate_bars") == []
    raw = [landed(1), landed(1, EARLIER), landed(None, low=None), {}, {}]
    actual = run("count_duplicate_bars", raw_prices=raw)
    assert actual == [(july_date(28), "AAA", 3, 2, 2, 1), (None, None, 2, 1, 1, 0)]


def test_flag_price_spikes(run):
    closes = [10, 10, 20, 10, "20.01", 10, 5, 10, "4.99", 10, 10]
    bars = [bar(day, close) for day, close in enumerate(closes, start=1)]
    actual = run("flag_price_spikes", "trade_day", "median_close", price_snapshots=bars)
    assert actual == [(july_date(5), 10), (july_date(9), 10)]


def test_profile_payload_keys(run):
    duplicate = page(1, "ada", {"id": 1, "owner": {"id": 2}}, {"id": "1"}, 7)
    responses = [
        duplicate,
        duplicate,
        page(2, "bob", {"id": 1.5}),
        page(3, "cy", {"id": 1}, status=500),
    ]
    columns = "field", "json_type", "records", "owners"
    actual = run("profile_payload_keys", *columns, repo_responses=responses)
    assert actual == [
        ("id", "number", 2, 2),
        ("id", "string", 1, 1),
        ("owner", "object", 1, 1),
    ]


def test_owner_activity(run):
    cutoff = datetime(2022, 7, 28)
    before_cutoff = datetime(2022, 7, 27, 23, 59, 59)
    repos = [
        *[
            make_repo(1, "bob", "old", updated=before_cutoff),
            make_repo(1, "ada", "a", updated=cutoff),
        ],
        *[
            make_repo(2, "ada", "b", updated=cutoff),
            make_repo(3, "ada", "c", created=before_cutoff, updated=before_cutoff),
        ],
        make_repo(4, None, "d"),
    ]
    actual = run("owner_activity", repos=repos)
    assert actual == [
        ("ada", 3, 2, 1, before_cutoff, cutoff, 2, "b"),
        (None, 1, 0, 0, None, None, 4, "d"),
    ]


def test_resample_bars(run):
    bars = [bar(0, 12, openn=8), bar(2, 7), bar(3, 11, openn=15)]
    assert run("resample_bars", price_snapshots=bars) == [
        ("AAA", "month", date(2023, 6, 1), 8, 12, 8, 12, 4, 1),
        ("AAA", "month", july_date(1), 10, 15, 7, 11, 1, 2),
        ("AAA", "week", date(2023, 6, 26), 8, 12, 7, 7, -1, 2),
        ("AAA", "week", july_date(3), 15, 15, 11, 11, -4, 1),
    ]


def test_ticker_year_summary(run):
    out_of_range = [stored(LATER, "2022-07-28", close="99"), bar(29, 1)]
    bars = [
        stored(LATER, "2022-07-29", close="10"),
        bar(3, 20),
        bar(4, 5),
        bar(28, 20),
        *out_of_range,
    ]
    actual = run("ticker_year_summary", price_snapshots=bars)
    assert actual == [("AAA", 4, 20, july_date(3), 5, july_date(4), 20, 1.0, 0.75)]


def test_move_streaks(run):
    bars = [
        bar(day, close)
        for day, close in [(3, 11), (7, 12), (10, 10), (11, 15), (12, 15)]
    ]
    assert run("move_streaks", price_snapshots=bars) == [
        ("AAA", "flat", 1, 1, july_date(10), july_date(10), 0),
        ("AAA", "up", 2, 2, july_date(3), july_date(7), 3),
    ]


def test_corporate_action_summary(run):
    raw = [
        *[
            landed(1, "2022-07-28", d=9.0),
            landed(2, EARLIER, d=7.0),
            landed(3, EARLIER, d=0.5),
        ],
        *[
            landed(4, LATER, s=2.0, close=20.0),
            landed(5, "2023-07-28", s=1.5, close=math.inf),
        ],
        landed(6, ticker="BBB", d=-1.0),
    ]
    actual = run("corporate_action_summary", raw_prices=raw)
    assert actual == [("AAA", 1, 2, 0.5, 3.0, july_date(28), 0.025)]


def test_returns_and_volatility(run):
    bars = [bar(day, 20 if day % 2 else 10) for day in range(21)]
    actual = run("returns_and_volatility", price_snapshots=bars)
    assert actual[0][2:] == (None, None, None) and actual[19][2:] == (0, 1.0, None)
    assert actual[20][2:] == (-10, -0.5, approx(0.75 * math.sqrt(20 / 19 * 252)))


def test_moving_average_crossovers(run):
    bars = [bar(day, close) for day, close in enumerate([10] * 50 + [11, 9])]
    assert run("moving_average_crossovers", price_snapshots=bars) == [
        ("AAA", july_date(50), "up", approx(10.05), approx(10.02)),
        ("AAA", july_date(51), "down", 10, 10),
    ]


def test_sector_index(run):
    closes = [("A", 3, 1), ("A", 4, 8), ("A", 5, 2), ("B", 1, 2), ("B", 4, 1)]
    closes += [("C", 3, 1), ("C", 4, 9)]
    actual = run(
        "sector_index",
        price_snapshots=[
            bar(day, close, ticker=ticker) for ticker, day, close in closes
        ],
        tickers=[
            {"ticker": "A", "sector": "s"},
            {"ticker": "B", "sector": "s"},
            {"ticker": "C"},
        ],
    )
    assert actual == [
        ("s", july_date(4), 2, approx(2), approx(200)),
        ("s", july_date(5), 1, approx(0.25), approx(50)),
    ]


def test_backtest_momentum_portfolios(run):
    # The trailing returns of A and B through April tie as doubles, but B's exact return is lower.
    closes = {
        "A": {
            1: "99999999.97",
            2: "1",
            4: "99999999.98",
            5: "49999999.99",
            6: "99999999.98",
        },
        "B": {1: "99999999.98", 4: "99999999.99"},
    }
    bars = [
        stored(LATER, f"2023-0{month}-15", ticker, close, close)
        for ticker in closes
        for month, close in closes[ticker].items()
    ]
    assert run("backtest_momentum_portfolios", price_snapshots=bars) == [
        (date(2023, 5, 1), 3, 1, 1, 1.0, 1.0),
        (date(2023, 5, 1), 5, 1, 1, 0.5, 0.5),
        (date(2023, 6, 1), 5, 1, 0, 2.0, 1.0),
    ]


def test_describe_prices_with_huge_values(run):
    raw = [landed(1, close=1e200, high=1.5e308), landed(2, close=-1e200, high=1.5e308)]
    actual = run(
        "describe_prices", "ticker", "measure", "mean", "stddev", raw_prices=raw
    )
    assert (None, "close", 0, approx(math.sqrt(2) * 1e200)) in actual
    assert ("AAA", "high", 1.5e308, 0) in actual and len(actual) == 10


def test_land_price_history(run):
    day = "2023-07-27 00:00:00-04:00"
    bodies = [
        f"DATE,close,low,high,open,volume,splits\r\n\r\n{day},1e999,.5,-2,1.5,+7,2\n1,2\n,,,,,1.0,",
        f"open,high,low,close,date,volume,volume,dividends\n1,2,3,4,{day},5,6,0.25",
        f"open,open,low,close,date\n1,2,3,4,{day}",
        None,
    ]
    extracts = [
        {
            "extract_id": i,
            "ticker": "AAA",
            "fetched_at": utc("2023-07-28 23:59"),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
    columns = (
        "fetch_id",
        "process_date",
        "date",
        "open",
        "high",
        "low",
        "close",
        "v",
        "d",
        "s",
    )
    assert run("land_price_history", *columns, price_extracts=extracts) == [
        (0, july_date(28), utc("2023-07-27 04:00"), 1.5, -2, None, None, 7, None, 2),
        (0, july_date(28), *[None] * 8),
        (1, july_date(28), utc("2023-07-27 04:00"), 1, 2, 3, 4, None, 0.25, None),
    ]
