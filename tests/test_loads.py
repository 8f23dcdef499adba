"""Test that Parquet and database loads are idempotent and that rejected loads change nothing."""

from datetime import date
from decimal import Decimal

import pytest

from barledger import schemas
from barledger.plans import catch_up, current_prices, repo_loads, upkeep
from barledger.quality import landed as landed_checks
from barledger.sinks import Database, DatabaseTable, ParquetTable, layouts
from barledger.sources.files import read_table, table_path
from tests.support import make_df, landed, rows_of, stored, utc

OTHER_DATES = [None, "", "2023-07-27", "2023-7-28", "2023-07-28 "]


@pytest.fixture(params=["parquet", "database"])
def new_table(request, spark, tmp_path):
    def make_table(layout):
        if request.param == "parquet":
            return ParquetTable(spark, str(tmp_path / "table"), layout)
        database = Database.embedded(spark)
        padded_widths = {"process_date": 20}
        return DatabaseTable(
            database, "market.prices", layout.schema, widths=padded_widths
        )

    return make_table


@pytest.fixture
def snapshots(spark, new_table):
    table = new_table(layouts.SNAPSHOTS)
    rows = [*map(stored, OTHER_DATES), stored("2023-07-28", ticker="OLD")]
    table.ensure()
    table.append(make_df(spark, rows, table.schema))
    return table


def raw(spark, *rows):
    return make_df(spark, rows, schemas.RAW_PRICES)


def test_delete_snapshot_matches_exact_date_string_and_is_idempotent(spark, snapshots):
    expected = rows_of(make_df(spark, map(stored, OTHER_DATES), snapshots.schema))
    for process_date in ("2023-07-28", "2023-07-28", "2020-01-01"):
        assert rows_of(upkeep.delete_snapshot(snapshots, process_date)) == expected


def test_resume_inserts_each_missing_bar_once(spark, snapshots):
    bars = [
        landed(1, "2023-07-03", close=99.0),
        landed(2, close=5.0),
        landed(3, close=6.0),
    ]
    source_df = raw(spark, *({**bar, "ticker": "OLD"} for bar in bars))
    for _ in range(2):
        resumed = catch_up.resume_partial_load(source_df, snapshots, "2023-07-28")
        assert rows_of(resumed, "close") == [(Decimal(6),), (Decimal(11),)]


@pytest.mark.parametrize(
    ("job", "source", "layout", "second_action"),
    [
        (
            current_prices.upsert_current_prices,
            "raw_prices",
            layouts.CURRENT_PRICES,
            "unchanged",
        ),
        (
            repo_loads.upsert_repo_catalog,
            "repo_responses",
            layouts.CURRENT_REPOS,
            "kept",
        ),
    ],
)
def test_upsert_is_idempotent(spark, awkward_dir, job, source, layout, second_action):
    target = ParquetTable.scratch(spark, layout)
    first_run, second_run = (
        rows_of(job(table_path(awkward_dir, source), target)) for _ in range(2)
    )
    assert {row[-1] for row in first_run} == {"inserted"}
    assert second_run == [(*row[:-1], second_action) for row in first_run]


def test_each_raw_row_is_either_valid_or_quarantined(spark, awkward_dir):
    target = ParquetTable.scratch(spark, landed_checks.VALID_BARS)
    quarantine = ParquetTable.scratch(spark, landed_checks.QUARANTINED_BARS)
    source_df = read_table(spark, awkward_dir, "raw_prices")
    invalid_df = landed_checks.quarantine_bad_bars(source_df, target, quarantine)
    invalid_ids = set(rows_of(invalid_df, "row_id"))
    valid_ids = set(rows_of(target.scan(), "row_id"))
    assert valid_ids and valid_ids == set(rows_of(source_df, "row_id")) - invalid_ids


def test_backfill_inserts_each_missing_snapshot_once(spark, snapshots):
    count_before = snapshots.scan().count()
    source_df = raw(spark, landed(1), landed(2, ticker="OLD"))
    for expected in ([("AAA", "2023-07-28")], []):
        added = catch_up.backfill_price_snapshots(
            source_df, snapshots, "2023-07-28", "2023-07-28"
        )
        assert rows_of(added, "ticker", "process_date") == expected
    assert snapshots.scan().count() == count_before + 1
