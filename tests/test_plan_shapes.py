"""Tests for the physical plan properties that determine how jobs scale."""

import re
from datetime import date

import pytest

from barledger.analytics.market import market_breadth, top_daily_movers
from barledger.analytics.peers import similar_tickers
from barledger.operators import prices
from barledger.operators.partitioning import join_summary
from barledger.operators.rows import dedup_by_key
from barledger.quality.gaps import fill_price_gaps
from barledger.quality.landed import count_duplicate_bars
from barledger.repos.crawls import repo_name_history
from barledger.sources import extracts, listings
from barledger.sources.files import read_bars, read_table
from tests.support import get_executed_plan, rows_of


@pytest.fixture(scope="module")
def verbose(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def test_daily_load_is_single_scan_with_pushdown_and_column_pruning(
    verbose, sample_dir
):
    raw_df = read_table(verbose, sample_dir, "raw_prices")
    plan = get_executed_plan(
        prices.to_price_rows(prices.filter_for_snapshot(raw_df, date(2023, 7, 28)))
    )
    pushed_filters, read_schema = plan.split("PushedFilters:")[1].split("ReadSchema:")
    for predicate in (
        "EqualTo(process_date",
        "GreaterThanOrEqual(date",
        "LessThan(date",
    ):
        assert predicate in pushed_filters
    assert (
        "fetched_at" not in read_schema
        and "Exchange" not in plan
        and "Python" not in plan
    )


def test_top_movers_applies_partial_limit_before_each_shuffle(verbose, sample_dir):
    plan = get_executed_plan(top_daily_movers(read_bars(verbose, sample_dir)))
    assert plan.count("Exchange") == plan.count(", Partial") == 2


def test_dedup_drops_duplicates_before_shuffle(verbose, sample_dir):
    plan = get_executed_plan(
        dedup_by_key(read_table(verbose, sample_dir, "raw_prices"), ["row_id"])
    )
    assert ", Partial" in plan.split("Exchange")[1]


def test_duplicate_count_shuffles_only_min_max_prices_and_one_null_count(
    verbose, sample_dir
):
    plan = get_executed_plan(
        count_duplicate_bars(read_table(verbose, sample_dir, "raw_prices"))
    )
    (per_date_agg,) = re.findall(r"HashAggregate.*partial_min.*", plan)
    assert re.findall(r"partial_(\w+)", per_date_agg) == ["min"] * 4 + ["max"] * 5


@pytest.mark.parametrize("parse", [listings.flatten_repos, listings.check_repos])
def test_json_bodies_are_parsed_once_in_the_jvm(verbose, sample_dir, parse):
    plan = get_executed_plan(parse(read_table(verbose, sample_dir, "repo_responses")))
    assert (
        plan.count("from_json") == 1 and "Exchange" not in plan and "Python" not in plan
    )


@pytest.mark.parametrize(
    "parse",
    [
        extracts.bars_by_name,
        extracts.bars_by_position,
        extracts.check_extract_columns,
        extracts.unbound_lines,
    ],
)
def test_csv_bodies_are_split_once(verbose, sample_dir, parse):
    plan = get_executed_plan(parse(read_table(verbose, sample_dir, "price_extracts")))
    assert plan.count("replace(body") == 1 and "Exchange" not in plan


def test_reused_dataframes_are_parsed_or_hashed_once(verbose, sample_dir):
    history_df = repo_name_history(read_table(verbose, sample_dir, "repo_responses"))
    assert "from_json" not in get_executed_plan(history_df)
    assert "MapInArrow" not in get_executed_plan(
        similar_tickers(read_bars(verbose, sample_dir))
    )


def test_fill_price_gaps_does_not_generate_dates_beyond_calendar(spark):
    # Generating every date up to the second bar would run out of memory.
    day_expr = "date_from_unix_date(int(id * 2e9)) AS trade_day"
    bars_df = spark.range(2).selectExpr("'A' AS ticker", "1 AS close", day_expr)
    tickers_df = spark.sql("SELECT 'A' ticker, 'X' exchange")
    calendar_df = spark.sql("SELECT 'X' exchange, DATE '2023-07-28' trade_day")
    assert fill_price_gaps(bars_df, tickers_df, calendar_df).count() == 1


def test_market_breadth_median_uses_shuffle_join_only_above_broadcast_threshold(spark):
    session = spark.newSession()
    day_expr = "date_from_unix_date(int(id % 2)) AS trade_day"
    bars_df = session.range(30_000).selectExpr(
        "string(id) AS ticker", day_expr, "sin(id) AS move"
    )
    tickers_df = session.sql("SELECT '1' ticker, 'X' exchange, 'energy' sector")
    results = []
    for threshold, expect_shuffle in [("32k", False), ("1", True)]:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        breadth_df = market_breadth(bars_df, tickers_df)
        assert ("SortMergeJoin" in get_executed_plan(breadth_df)) == expect_shuffle
        results.append(rows_of(breadth_df))
    assert results[0] == results[1]


def test_join_summary_uses_skew_join_when_summary_is_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = join_summary(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_executed_plan(joined_df)
