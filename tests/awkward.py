"""Generate a small edge-case dataset with many nulls, ties, duplicates and boundary values.

All data is synthetic, including the deliberately malformed CSV and JSON.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from barledger import schemas
from tests.support import make_arrow_table, utc

TICKERS = ["A", "a", "A ", "B", "C", "D", "E", "É", "ﬁ", "😀", ""]
OWNERS = ["ada", "Ada", "ada ", "bo", "cy", "di", "é", "😀", ""]
NAN, INFINITY = float("nan"), float("inf")
EDGE_PRICES = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    0.0,
    -0.0,
    -1.005,
    1.005,
    2.675,
    1e-7,
    1e12,
]
EDGE_PRICES += [99999999.994, 99999999.995, -99999999.99]
EDGE_AMOUNTS = [
    None,
    *map(Decimal, ["0", "-3", "0.01", "1000", "99999999.99", "-99999999.99"]),
]
EDGE_TIMES = [
    "2022-07-07 23:59:59",
    "2022-07-09 00:00:00",
    "2022-07-28 23:59:59.999999",
    "2022-07-29 00:00:00",
    "2022-11-06 08:30:00",
    "2022-11-06 09:30:00",
    "2023-02-28 12:00:00",
    "2023-03-01 00:00:00",
    "2023-03-12 02:30:00",
    "2023-07-08 00:00:00",
    "2023-07-27 04:00:00",
    "2023-07-27 15:30:00",
    "2023-07-28 23:59:59.999999",
    "2023-07-29 00:00:00",
]
STORED_DATES = [
    "2023-05-31",
    "2023-06-15",
    "2023-06-30",
    "2023-07-08",
    "2023-07-27",
    "2023-07-28",
]
EDGE_DATES = [
    None,
    "",
    "2023-7-28",
    "2023-07-28 ",
    "2023-02-30",
    "28/07/2023",
    "other",
    "../é=1",
]
USER_INPUT_DATES = [*EDGE_DATES, "2023-07-28\n", "2023-07", "0000-01-01"]
USER_INPUT_DATES += ["２０２３-07-28", "2024-2-29"]
HEADER = "Open,High,Low,Close,Volume,Dividends,Splits,Date"
EDGE_HEADERS = [
    HEADER.upper(),
    "Date,Close,Low,High,Open",
    f"{HEADER},Open",
    f" {HEADER}",
    "<html>",
]
EDGE_CELLS = [
    "",
    "n/a",
    "inf",
    "NaN",
    " 1",
    "1d",
    "+2.675",
    "-1.005",
    "1e2",
    "15E-3",
    "1e8",
    "0x1",
]
EDGE_CELL_TIMES = [
    "2023-02-30 00:00:00-04:00",
    "2023-07-27",
    "2023-07-27 24:00:00+00:00",
    "",
]
EDGE_JSON_VALUES = {
    "id": [None, "7", 7.0, 2**63, 2**63 - 1, -(2**63), True, [1]],
    "name": [None, 5, "😀" * 255, "x" * 256, "", 'q"\\\n', {"name": "inner"}],
    "html_url": [None, False, "u" * 500, "u" * 501],
    "created_at": [None, 20230601, "2023-02-30T00:00:00Z", "2023-06-01T12:00:00+00:00"],
    "updated_at": [
        None,
        "2023-06-01T24:00:00Z",
        "2023-06-01T12:00:00Z\n",
        "2023-03-12T02:30:00Z",
    ],
}
EDGE_ELEMENTS = [
    None,
    3,
    '{"id": 1}',
    [{"id": 1}],
    {},
    {"ID": 1, " id": 2, "owner": {"id": 3}},
]
EDGE_BODIES = [None, "", "[]", " [ ]\n", '{"id": 1}']
EDGE_BODIES += ['[{"id": 1}', "[1] x", "[1],[2]", "[]]", "null"]


class RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def near_midnight(self):
        """Return a timestamp near midnight UTC, with occasional one-microsecond jitter.

        The 150-second step produces ties and gaps of exactly five minutes or one hour.
        """
        seconds = 150 * self.randint(-30, 30)
        jitter = self.mostly(0, [1, -1])
        return utc("2023-07-28 00:00") + timedelta(seconds=seconds, microseconds=jitter)

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
        self.shuffle(rows)
        return rows


def write_edge_case_dataset(output_dir, seed=1):
    rng = RandomDataGenerator(seed)
    tables = {
        "raw_prices": rng.with_copies(
            [_make_raw_price(rng, row_id) for row_id in range(900)]
        ),
        "price_snapshots": rng.with_copies(
            [_make_snapshot_row(rng) for _ in range(4000)]
        ),
        "price_extracts": [_make_extract(rng, extract_id) for extract_id in range(60)],
        "run_parameters": [_make_request(rng, run_id) for run_id in range(200)],
        "tickers": [_make_ticker(rng, ticker) for ticker in [*TICKERS[1:], "NEVER"]],
        "trading_days": rng.with_copies(_make_trading_days(rng)),
        "repo_responses": rng.with_copies(
            [_make_response(rng, response_id) for response_id in range(300)]
        ),
        "repos": rng.with_copies([_make_repo(rng) for _ in range(200)]),
        "repo_owners": [{"owner": owner} for owner in [*OWNERS[2:], "bo", "unknown"]],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, schemas.TABLE_SCHEMAS[name]),
            output_dir / f"{name}.parquet",
        )


def _make_raw_price(rng, row_id):
    fetch_rng = RandomDataGenerator(rng.randrange(90))
    process_dates = [
        date(2023, 7, 8),
        date(2023, 7, 27),
        date(2024, 2, 29),
        date(2020, 1, 1),
    ]
    return {
        "row_id": row_id,
        "fetch_id": fetch_rng.randrange(40),
        "ticker": fetch_rng.choice(TICKERS),
        "process_date": fetch_rng.mostly(date(2023, 7, 28), process_dates, 0.6),
        "fetched_at": utc("2023-07-27 23:00")
        + timedelta(minutes=30 * fetch_rng.randrange(4)),
        "landed_at": fetch_rng.near_midnight(),
        "date": rng.mostly(utc(rng.choice(EDGE_TIMES)), [None], 0.05),
        "v": rng.mostly(rng.randrange(1000), [None, -5]),
        "d": rng.mostly(0.0, [None, NAN, INFINITY, -1.0, 0.25, 0.5], 0.3),
        "s": rng.mostly(0.0, [None, NAN, -2.0, 2.0, 0.1]),
        **{
            name: rng.mostly(rng.randint(9400, 10600) / 1000, EDGE_PRICES)
            for name in schemas.PRICE_COLUMNS
        },
    }


def _make_snapshot_row(rng):
    amounts = {
        name: Decimal(rng.randint(995, 1005)) / 100 for name in schemas.AMOUNT_COLUMNS
    }
    amounts["difference"] = amounts["close"] - amounts["openn"]
    default_time = datetime(2023, 3, 15, 4) + timedelta(days=rng.randrange(140))
    return {
        "ticker": rng.choice([*TICKERS, None]),
        "date": rng.mostly(
            default_time, [None, *map(datetime.fromisoformat, EDGE_TIMES)]
        ),
        "process_date": rng.mostly(rng.choice(STORED_DATES), EDGE_DATES, 0.03),
        **{
            name: rng.mostly(value, EDGE_AMOUNTS, 0.03)
            for name, value in amounts.items()
        },
    }


def _make_extract(rng, extract_id):
    def make_cell(column):
        if column.lower() != "date":
            return rng.mostly(str(rng.randint(9000, 11000) / 1000), EDGE_CELLS)
        offset = rng.choice(["+00:00", "-04:00", "+05:30"])
        return rng.mostly(rng.choice(EDGE_TIMES)[:19] + offset, EDGE_CELL_TIMES)

    header = rng.mostly(HEADER, EDGE_HEADERS, 0.4)
    lines = [
        rng.mostly(
            ",".join(map(make_cell, header.split(","))),
            ["", "1,2", ",,,,,,,", " "],
            0.08,
        )
        for _ in range(rng.randrange(12))
    ]
    newline = rng.choice(["\n", "\r\n"])
    body = (
        rng.mostly("", [newline])
        + newline.join([header, *lines])
        + rng.choice(["", newline])
    )
    return {
        "extract_id": extract_id,
        "ticker": rng.choice(TICKERS),
        "fetched_at": rng.near_midnight(),
        "body": rng.mostly(body, [None, "", "\r\n\n", body[:-7], body + "\r"]),
    }


def _make_request(rng, run_id):
    return {
        "run_id": run_id,
        "ticker": rng.choice([*TICKERS, None, "NEVER"]),
        "process_date": rng.mostly(
            rng.choice([*STORED_DATES, "2020-1-1"]), USER_INPUT_DATES, 0.5
        ),
        "triggered_at": rng.near_midnight(),
    }


def _make_ticker(rng, ticker):
    successors = {
        "a": "B",
        "B": "C",
        "A ": "C",
        "C": "GONE",
        "D": "E",
        "E": "D",
        "É": "D",
        "": "",
    }
    return {
        "ticker": ticker,
        "company": rng.mostly(f" {ticker} Works", [None]),
        "exchange": rng.mostly(rng.choice("XY"), [None, "x"], 0.25),
        "sector": rng.mostly(rng.choice(["tools", "food"]), [None, "all"], 0.3),
        "industry": rng.mostly("saws", [None, "Saws"], 0.3),
        "listed_on": rng.choice([None, date(2020, 1, 1), date(2023, 4, 3)]),
        "delisted_on": rng.choice([None, date(2023, 3, 4), date(2023, 7, 3)]),
        "successor": successors.get(ticker),
    }


def _make_trading_days(rng):
    days = [date(2022, 7, 20) + timedelta(days=offset) for offset in range(378)]
    return [
        {"exchange": exchange, "trade_day": day}
        for exchange in "XY"
        for day in days
        if day.weekday() < 5 and rng.random() > 0.05
    ]


def _make_repo_id(rng, owner):
    """Draw an id from a range shared by three owners, so that several owner clusters form."""
    return OWNERS.index(owner) // 3 * 1000 + rng.randrange(60)


def _make_record(rng, owner):
    record = {
        "id": _make_repo_id(rng, owner),
        "name": rng.mostly("tides", ["Tides", "waves"]),
        "html_url": "https://code.example/tides",
        "created_at": "2022-07-28T00:00:00Z",
        "updated_at": f"2022-07-{rng.randint(27, 29)}T00:00:00Z",
        "stars": rng.choice([1, 1.5, "1", None, [], True, 10**30]),
    }
    for key, edge_cases in EDGE_JSON_VALUES.items():
        could_merge_clusters = key == "id" and owner not in OWNERS[:3]
        record[key] = rng.mostly(
            record[key], [None] if could_merge_clusters else edge_cases, 0.1
        )
    return {key: value for key, value in record.items() if rng.random() > 0.02}


def _make_response(rng, response_id):
    owner = rng.choice(OWNERS)
    elements = [
        rng.mostly(_make_record(rng, owner), EDGE_ELEMENTS, 0.1) for _ in range(6)
    ]
    body = json.dumps(elements, ensure_ascii=rng.random() < 0.5)
    return {
        "response_id": response_id,
        "crawl_id": rng.randrange(5),
        "owner": owner,
        "page": rng.mostly(rng.randint(1, 3), [0, 4]),
        "has_next": rng.mostly(True, [False, None], 0.4),
        "status": rng.mostly(200, [None, 204, 500], 0.3),
        "body": rng.mostly(body, EDGE_BODIES),
        "fetched_at": rng.near_midnight(),
    }


def _make_repo(rng):
    owner = rng.choice(OWNERS)
    timestamps = [None, *(datetime(2022, 7, day) for day in (27, 28, 28, 29))]
    return {
        "owner": rng.mostly(owner, [None]),
        "id": rng.mostly(_make_repo_id(rng, owner), [None]),
        "project_name": rng.mostly("tides", [None, "ﬁ", "😀", "x" * 300]),
        "url": rng.mostly("https://code.example/tides", [None]),
        "created": rng.choice(timestamps),
        "updated": rng.choice(timestamps),
    }
