"""Check that stream results are unaffected by arrival order, batching, restarts and replays."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barledger import schemas
from barledger.sinks import ParquetTable, layouts
from barledger.sources.files import read_table, table_path
from barledger.streaming import crawl_watch, overdue, price_tables, price_watch
from barledger.streaming.landing import StreamConfig
from tests.support import make_arrow_table, assert_same_rows, rows_of, run_sql, utc

NUM_BATCHES = 3
SINGLE_INPUT_JOBS = {
    "stream_append_prices": (
        price_tables.append_prices,
        price_tables.PRICE_LOG,
        "raw_prices",
    ),
    "stream_latest_bars": (
        price_tables.latest_bars,
        price_tables.LATEST_BARS,
        "raw_prices",
    ),
    "stream_landing_monitor": (
        price_watch.landing_monitor,
        price_watch.HOURLY_LANDING_STATS,
        "raw_prices",
    ),
    "stream_repo_catalog": (
        crawl_watch.repo_catalog,
        crawl_watch.LIVE_CATALOG,
        "repo_responses",
    ),
    "stream_failure_bursts": (
        crawl_watch.failure_bursts,
        crawl_watch.FAILURE_BURSTS,
        "repo_responses",
    ),
}


class LandingSimulator:
    """Writes a dataset to landing folders in randomized batches between job restarts."""

    def __init__(self, data_dir, root):
        self.data_dir = data_dir
        self.root = root
        self.tables = []
        self.run = StreamConfig(str(root / "checkpoint"), files_per_batch=1)

    def folder(self, table_name):
        self.tables.append(table_name)
        (self.root / table_name).mkdir()
        return str(self.root / table_name)

    def deliver(self, batch_id):
        for table_name in self.tables:
            rows = pq.read_table(table_path(self.data_dir, table_name))
            indices = random.Random(7).sample(range(rows.num_rows), rows.num_rows)
            pq.write_table(
                rows.take(indices[batch_id::NUM_BATCHES]), self.root / "arriving"
            )
            (self.root / "arriving").rename(
                self.root / table_name / f"{batch_id}.parquet"
            )

    def forget_commit(self, batch_id):
        """Simulate a crash after writing a batch but before committing it to the checkpoint."""
        for filename in (str(batch_id), f".{batch_id}.crc"):
            Path(self.run.checkpoint, "commits", filename).unlink(missing_ok=True)

    def check(self, query_name, job):
        job()
        self.deliver(0)
        job()
        self.forget_commit(0)
        for batch_id in range(1, NUM_BATCHES):
            self.deliver(batch_id)
        job()
        self.forget_commit(NUM_BATCHES - 1)
        assert_same_rows(job(), run_sql(self.data_dir, query_name))


@pytest.fixture
def landing(awkward_dir, tmp_path):
    return LandingSimulator(awkward_dir, tmp_path)


@pytest.mark.parametrize("name", SINGLE_INPUT_JOBS)
def test_single_input_jobs_with_empty_target(spark, landing, tmp_path, name):
    job, layout, source = SINGLE_INPUT_JOBS[name]
    folder = landing.folder(source)
    target = ParquetTable(spark, str(tmp_path / "target"), layout)
    landing.check(name, lambda: job(folder, target, landing.run))


def test_load_snapshots_incrementally(spark, landing, awkward_dir):
    existing_df = read_table(spark, awkward_dir, "price_snapshots")
    folder = landing.folder("raw_prices")
    target = ParquetTable.copy_of(existing_df, layouts.SNAPSHOTS)
    untouched_files = target.scan(["2023-06-30", "other"]).inputFiles()
    landing.check(
        "load_snapshots_incrementally",
        lambda: price_tables.load_snapshots_incrementally(folder, target, landing.run),
    )
    assert set(untouched_files) <= set(target.scan().inputFiles())


def test_move_alerts(spark, landing, awkward_dir):
    folder = landing.folder("raw_prices")
    tickers_df = read_table(spark, awkward_dir, "tickers")
    target = ParquetTable.scratch(spark, price_watch.ALERTS)
    landing.check(
        "stream_move_alerts",
        lambda: price_watch.move_alerts(folder, tickers_df, target, landing.run),
    )


def test_overdue_requests(spark, landing):
    folders = landing.folder("run_parameters"), landing.folder("raw_prices")
    target = ParquetTable.scratch(spark, overdue.REQUEST_STATUSES)
    landing.check(
        "stream_overdue_requests",
        lambda: overdue.overdue_requests(*folders, target, landing.run),
    )


def test_pending_request_is_not_overdue_until_deadline_passes(spark, landing):
    folders = landing.folder("run_parameters"), landing.folder("raw_prices")
    request = {"run_id": 1, "ticker": "AAA", "triggered_at": utc("2023-07-28 06:00")}
    pq.write_table(
        make_arrow_table([request], schemas.RUN_PARAMETERS), f"{folders[0]}/1.parquet"
    )
    target = ParquetTable.scratch(spark, overdue.REQUEST_STATUSES)
    overdue.overdue_requests(*folders, target, landing.run)
    for now, expected in [("06:00:01", None), ("06:05:00", None), ("06:05:01", True)]:
        statuses_df = overdue.read_request_statuses(target, utc(f"2023-07-28 {now}"))
        assert rows_of(statuses_df, "overdue") == [(expected,)]


def test_job_with_trigger_interval_runs_until_stopped(spark, landing, awkward_dir):
    folder = landing.folder("raw_prices")
    config = replace(landing.run, interval="200 milliseconds")
    target = ParquetTable.scratch(spark, price_tables.PRICE_LOG)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(price_tables.append_prices, folder, target, config)
        for batch_id in range(NUM_BATCHES):
            landing.deliver(batch_id)
            commit_file, deadline = (
                Path(config.checkpoint, "commits", str(batch_id)),
                time.time() + 120,
            )
            while not (commit_file.exists() or future.done() or time.time() > deadline):
                time.sleep(0.1)
        for query in spark.streams.active:
            query.stop()
        assert_same_rows(future.result(), run_sql(awkward_dir, "stream_append_prices"))
