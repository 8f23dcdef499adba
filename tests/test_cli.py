import pytest

from barledger import cli
from barledger.sources.files import table_path
from tests.support import rows_of


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)

    def run_command(command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return cli.main([command, *flags])

    return run_command


def test_snapshot_commands_run_sequentially_on_same_table(run, awkward_dir, tmp_path):
    source = table_path(awkward_dir, "raw_prices")
    target = tmp_path / "snapshots"
    extracts = table_path(awkward_dir, "price_extracts")
    requests = table_path(awkward_dir, "run_parameters")
    steps = {
        "follow": {
            "table": "snapshots",
            "landing": source,
            "checkpoint": tmp_path / "checkpoint",
        },
        "append-extracts": {"source": extracts, "quarantine": tmp_path / "quarantine"},
        "load-requests": {
            "source": source,
            "requests": requests,
            "output": tmp_path / "outcomes",
        },
        "backfill": {"source": source, "first": "2023-07-01", "last": "2023-07-03"},
        "resume": {"source": source, "process_date": "2023-07-28"},
        "compact": {"process_dates": "2023-07-28"},
        "expire": {"keep_newest": 1},
    }
    for command, options in steps.items():
        assert run(command, target=target, **options) == 0


def test_commands_populate_separate_target_tables(run, awkward_dir, tmp_path, capsys):
    raw, responses, accounts, tickers, requests = (
        table_path(awkward_dir, name)
        for name in (
            "raw_prices",
            "repo_responses",
            "repo_owners",
            "tickers",
            "run_parameters",
        )
    )
    commands = {
        "refresh": {"source": raw},
        "upsert-prices": {"source": raw},
        "load-repos": {
            "source": responses,
            "accounts": accounts,
            "quarantine": tmp_path / "bad",
        },
        "upsert-repos": {"source": responses},
        "watch-moves": {
            "landing": raw,
            "tickers": tickers,
            "checkpoint": tmp_path / "moves",
        },
        "watch-requests": {
            "landing": raw,
            "requests": requests,
            "checkpoint": tmp_path / "asked",
        },
    }
    for command, options in commands.items():
        assert run(command, target=tmp_path / command, **options) == 0
        assert run("show", target=tmp_path / command) == 0
        assert int(capsys.readouterr().out.split()[-2]) > 0
    assert run("show", target=tmp_path / "watch-requests", table="verdicts") == 0
    assert "overdue" in capsys.readouterr().out


def test_fetch_commands_read_from_local_file_mirror(spark, run, tmp_path):
    # The provider responses are synthetic test data.
    history_csv = "Date,Open,High,Low,Close\n2023-07-27 00:00:00-04:00,1,3,1,2.5"
    (tmp_path / "AAA.csv").write_text(history_csv)
    (tmp_path / "ada-1.json").write_text("[]")
    accounts, prices, pages = (
        str(tmp_path / name) for name in ("accounts", "prices", "pages")
    )
    spark.sql("SELECT 'ada' AS owner").write.parquet(accounts)

    options = {
        "url_pattern": f"{tmp_path.as_uri()}/{{ticker}}.csv",
        "process_date": "2023-07-28",
    }
    assert run("fetch-snapshot", tickers="AAA", target=prices, **options) == 0
    assert rows_of(spark.read.parquet(prices), "ticker", "difference") == [("AAA", 1.5)]

    page_pattern = f"{tmp_path.as_uri()}/{{owner}}-{{page}}.json"
    assert (
        run(
            "crawl",
            accounts=accounts,
            crawl_id=1,
            url_pattern=page_pattern,
            landing=pages,
        )
        == 0
    )
    assert rows_of(spark.read.parquet(pages), "owner", "status", "body") == [
        ("ada", 200, "[]")
    ]
    missing_page_pattern = f"{page_pattern}.missing"
    assert (
        run(
            "crawl",
            accounts=accounts,
            crawl_id=2,
            url_pattern=missing_page_pattern,
            landing=pages,
        )
        == 1
    )

    tickers = str(tmp_path / "symbols")
    landing = str(tmp_path / "landed")
    spark.sql("SELECT 'AAA' AS ticker").write.parquet(tickers)
    history_pattern = options["url_pattern"]
    assert (
        run(
            "land-prices", tickers=tickers, url_pattern=history_pattern, landing=landing
        )
        == 0
    )
    assert rows_of(spark.read.parquet(landing), "ticker", "close") == [("AAA", 2.5)]
