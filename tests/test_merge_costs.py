"""Test that updates do not rewrite unaffected files."""

import json
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from barledger import schemas
from barledger.errors import LoadError
from barledger.plans import catch_up, current_prices, repo_loads
from barledger.sinks import ParquetTable, changelog, layouts
from barledger.streaming import crawl_watch
from barledger.streaming.landing import StreamConfig
from tests.support import (
    make_arrow_table,
    make_df,
    landed,
    get_executed_plan,
    rows_of,
    stored,
    utc,
)


def get_input_files(table):
    return set(table.scan().inputFiles())


def make_current_prices_table(spark, *days):
    df = make_df(
        spark, [stored("2023-07-28", day) for day in days], schemas.PRICE_SNAPSHOTS
    )
    return ParquetTable.copy_of(
        current_prices.current_from_snapshots(df), layouts.CURRENT_PRICES
    )


def merge_bars(target, *rows):
    raw_df = make_df(target.spark, rows, schemas.RAW_PRICES)
    return current_prices.upsert_current_prices(raw_df, target)


def make_listing_response(response_id, repo_ids, name):
    body = json.dumps([{"id": repo_id, "name": name} for repo_id in repo_ids])
    response = {"status": 200, "body": body, "fetched_at": utc("2023-07-28")}
    return {"response_id": response_id, **response}


def test_new_response_appends_one_row_to_live_catalog(spark, tmp_path):
    target = ParquetTable.scratch(spark, crawl_watch.LIVE_CATALOG)
    landing = tmp_path / "landing"
    landing.mkdir()

    def ingest(response):
        path = landing / f"{response['response_id']}.parquet"
        pq.write_table(make_arrow_table([response], schemas.REPO_RESPONSES), path)
        return crawl_watch.repo_catalog(
            str(landing), target, StreamConfig(str(tmp_path / "progress"))
        )

    ingest(make_listing_response(1, range(100), "old"))
    files_before = get_input_files(target)
    catalog = ingest(make_listing_response(2, [0], "new"))
    assert rows_of(catalog, "id", "project_name") == list(
        enumerate(["new"] + ["old"] * 99)
    )
    assert files_before < get_input_files(target) and target.scan().count() == 101


def test_changelog_compacts_into_higher_levels_and_recovers_from_interruption(
    spark, monkeypatch
):
    monkeypatch.setattr(changelog, "_FAN_IN", 2)
    schema = schemas.build_schema(key=schemas.LONG, value=schemas.LONG)
    target = ParquetTable.scratch(spark, changelog.changelog_layout(schema, ["key"]))
    expected = {}
    for batch_id, keys in enumerate(
        [[0, 1, 2], [1], [3], [1, 4], [], [2], [5], [1], [6]]
    ):
        changes = make_df(
            spark, [{"key": key, "value": batch_id} for key in keys], schema
        )
        if batch_id == 3:
            with monkeypatch.context() as patch, pytest.raises(AttributeError):
                patch.delattr(changelog.Folder, "change_mark")
                changelog.append_changes(target, changes)
        changelog.append_changes(target, changes)
        expected |= dict.fromkeys(keys, batch_id)
    assert rows_of(changelog.read_current_rows(target)) == sorted(expected.items())
    assert target.partitions() == ["0_0", "0_1", "1_0", "1_1", "2_0", "2_1", "3_0"]


def test_upsert_rewrites_only_partitions_with_changed_prices(spark):
    target = ParquetTable.scratch(spark, layouts.CURRENT_PRICES)
    initial_rows = [landed(1, "2023-01-03"), landed(2, "2023-01-04"), landed(3)]
    current_prices.upsert_current_prices(
        make_df(spark, initial_rows, schemas.RAW_PRICES), target
    )
    q1_files = set(target.scan(["2023q1"]).inputFiles())
    updates_df = make_df(
        spark, [initial_rows[0], landed(4, close=12.0)], schemas.RAW_PRICES
    )
    assert rows_of(
        current_prices.upsert_current_prices(updates_df, target), "date", "action"
    ) == [
        (datetime(2023, 1, 3, 4), "unchanged"),
        (datetime(2023, 1, 4, 4), "kept"),
        (datetime(2023, 7, 27, 4), "updated"),
    ]
    assert q1_files < get_input_files(target)


def test_upsert_shuffles_source_and_target_by_key_once_each(spark, monkeypatch):
    target = make_current_prices_table(spark, "2023-07-03")
    plans = []
    monkeypatch.setattr(
        target, "rewrite", lambda _, df: plans.append(get_executed_plan(df))
    )
    merge_bars(target, landed(1), landed(2, "2023-07-03"))
    assert (
        len(set(re.findall(r"Exchange hashpartitioning\(ticker.*?\)", plans[0]))) == 2
    )


def test_rewritten_and_untouched_partitions_are_read_back_without_join(spark):
    merged = merge_bars(
        make_current_prices_table(spark, "2023-01-03", "2023-07-03"), landed(1)
    )
    assert "Join" not in get_executed_plan(merged)
    assert rows_of(merged, "action") == [("inserted",), ("kept",), ("kept",)]


def test_upsert_handles_null_keys_duplicate_rows_and_empty_input(spark):
    target = make_current_prices_table(
        spark, "2023-01-03", "2023-04-03", "2023-04-04", "2023-07-27"
    )
    # Both instants are 01:30 in the session time zone because of the DST transition.
    early = utc("2022-11-06 08:30")
    late = utc("2022-11-06 09:30")
    rows = [
        *[landed(1, date=early), landed(2, date=late)],
        landed(3, "2023-04-03", high=11.0, low=10.0),
        *[landed(4), landed(5, close=None), landed(6, ticker=None), landed(7, None)],
    ]
    expected = [
        ("AAA", datetime(2022, 11, 6, 8, 30), 11, "inserted"),
        ("AAA", datetime(2022, 11, 6, 9, 30), 11, "inserted"),
        ("AAA", datetime(2023, 1, 3, 4), 11, "kept"),
        ("AAA", datetime(2023, 4, 3, 4), 11, "unchanged"),
        ("AAA", datetime(2023, 4, 4, 4), 11, "kept"),
        ("AAA", datetime(2023, 7, 27, 4), None, "updated"),
        (None, datetime(2023, 7, 27, 4), 11, "inserted"),
    ]
    columns = ["ticker", "date", "close", "action"]
    assert rows_of(merge_bars(target, *rows, *rows), *columns) == expected
    assert rows_of(merge_bars(target), *columns) == [
        (*row[:-1], "kept") for row in expected
    ]


def test_catalog_uses_configured_bucket_count_and_rejects_mismatch(spark):
    target = ParquetTable.scratch(spark, layouts.current_repos_layout(buckets=20))

    def upsert(response, table):
        repo_loads.upsert_repo_catalog(
            make_df(spark, [response], schemas.REPO_RESPONSES), table
        )

    upsert(make_listing_response(1, range(500), "old"), target)
    files_before = get_input_files(target)
    upsert(make_listing_response(2, [0], "new"), target)
    assert len(files_before) == 20 and len(files_before - get_input_files(target)) == 1
    with pytest.raises(LoadError, match="partitioned"):
        upsert(
            make_listing_response(3, [0], "newer"),
            ParquetTable(spark, target.path, layouts.CURRENT_REPOS),
        )


def test_backfill_is_append_only_and_idempotent(spark):
    df = make_df(spark, [stored("2023-07-28", ticker="BBB")], schemas.PRICE_SNAPSHOTS)
    target = ParquetTable.copy_of(df, layouts.SNAPSHOTS)
    file_history = []
    for _ in range(2):
        file_history.append(get_input_files(target))
        raw_df = make_df(spark, [landed(1)], schemas.RAW_PRICES)
        catch_up.backfill_price_snapshots(raw_df, target, "2023-07-27", "2023-07-28")
    assert file_history[0] < file_history[1] == get_input_files(target)
