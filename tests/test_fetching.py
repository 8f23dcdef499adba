"""Offline tests for fetching. All services, responses and tokens are fake."""

import gc
import io
import json
import urllib.error
import urllib.request
import urllib.response

import pytest
from pyspark import TaskContext
from barledger.errors import UnfinishedCrawlError
from barledger.plans import crawling, fetching, repo_loads
from barledger.plans.landing import LANDED_PRICES, land_price_history
from barledger.sinks import ParquetTable, layouts
from barledger.sources.providers import WebProvider
from barledger.sources.web import Response, HttpTransport, Request, Service, fetch
from barledger.streaming.price_tables import load_snapshots_incrementally
from tests.support import rows_of, utc

URL = "https://code.example/users/{owner}/repos?page={page}"


def names(spark, column, *values):
    return spark.createDataFrame([(value,) for value in values], f"{column} string")


def make_paginated_service(num_pages, busy_at=None):
    def transport(request):
        page = request.row["page"]
        if request.row["owner"] == "gone":
            return Response(404, "{}")
        if page == busy_at:
            failures = [
                Response(503, "[]"),
                Response(200, "[NaN]"),
                Response(None, None),
            ]
            return failures[request.attempt - 1]
        record = dict.fromkeys(["name", "html_url", "created_at", "updated_at"]) | {
            "id": page
        }
        return Response(200, json.dumps([record]), has_next=page < num_pages)

    return Service(URL, transport=transport)


def make_price_provider():
    def transport(request):
        if "/NONE?" in request.url:
            return Response(404, "")
        assert request.url.endswith("?from=2022-07-29&to=2023-07-28")
        lines = [
            f"2023-07-{day} 00:00:00-04:00,1.004,3,1,2.016" for day in (27, 28, 29)
        ]
        return Response(200, "\n".join(["Date,Open,High,Low,Close", *lines]))

    url_template = "https://prices.example/{ticker}?from={first_day}&to={last_day}"
    return WebProvider(Service(url_template, transport=transport))


def test_requests_are_distributed_across_partitions_with_url_and_headers(spark):
    def transport(request):
        return Response(
            TaskContext.get().partitionId(),
            f"{request.url} {request.headers['Accept']}",
        )

    service = Service(
        "https://code.example/{owner}", {"Accept": "json"}, transport, connections=3
    )
    owners = names(spark, "owner", "a/b c", *map(str, range(30)))
    responses = fetch(owners, ["owner"], service).collect()
    assert {response.status for response in responses} == {0, 1, 2}
    assert "https://code.example/a%2Fb%20c json" in {
        response.body for response in responses
    }


def test_retries_stop_after_first_success_or_third_failure(spark):
    def transport(request):
        return Response(
            200 if request.attempt >= int(request.row["owner"]) else None, None
        )

    service = Service("{owner}", transport=transport)
    responses = fetch(names(spark, "owner", *"134"), ["owner"], service)
    expected = [("1", 1, True), ("3", 3, True), ("4", 3, False)]
    assert rows_of(responses, "owner", "tries", "ok") == expected


def test_crawl_lands_each_page_once_and_output_can_be_loaded(spark):
    accounts = names(spark, "owner", "ada", "ada", "gone")
    landing = ParquetTable.scratch(spark, crawling.CRAWL_ATTEMPTS)
    for num_pages in (3, 5):
        with pytest.raises(UnfinishedCrawlError) as exc_info:
            crawling.crawl_accounts(
                accounts, 1, make_paginated_service(num_pages), landing
            )
        expected = [
            ("ada", 1, "complete", 3, 3, 3, 200),
            ("gone", 1, "not_found", 1, 0, 0, 404),
        ]
        assert rows_of(exc_info.value.report) == expected

    target = ParquetTable.scratch(spark, layouts.REPOS)
    quarantine = ParquetTable.scratch(spark, repo_loads.REJECTED_RECORDS)
    loaded = repo_loads.load_repo_catalog(accounts, landing.path, target, quarantine)
    assert rows_of(loaded.rows, "owner", "id") == [("ada", 1), ("ada", 2), ("ada", 3)]
    assert rows_of(loaded.report, "owner", "reason") == [("gone", "bad_status")]


def test_interrupted_crawl_resumes_at_first_missing_page(spark):
    accounts = names(spark, "owner", "ada")
    service = make_paginated_service(4)
    full_landing = ParquetTable.scratch(spark, crawling.CRAWL_ATTEMPTS)
    pages = crawling.crawl_accounts(accounts, 1, service, full_landing).rows
    partial_landing = ParquetTable.copy_of(
        pages.filter("page <= 2"), crawling.CRAWL_ATTEMPTS
    )
    resumed = crawling.crawl_accounts(accounts, 1, service, partial_landing).rows
    assert rows_of(resumed, "page") == [(1,), (2,), (3,), (4,)]


def test_rerun_retries_failed_page_without_refetching_earlier_pages(spark):
    accounts = names(spark, "owner", "ada")
    landing = ParquetTable.scratch(spark, crawling.CRAWL_ATTEMPTS)
    with pytest.raises(UnfinishedCrawlError, match="failed"):
        crawling.crawl_accounts(
            accounts, 1, make_paginated_service(3, busy_at=2), landing
        )
    rerun = crawling.crawl_accounts(
        accounts, 1, make_paginated_service(3, busy_at=1), landing
    )
    assert rows_of(rerun.report) == [("ada", 1, "recovered", 6, 3, 3, 200)]
    assert rerun.rows.select("response_id").distinct().count() == 6


def test_fetch_price_history_reports_tickers_without_rows(spark):
    target = ParquetTable.scratch(spark, fetching.FETCHED_BARS)
    tickers = names(spark, "ticker", "AAA", "NONE")
    fetched = fetching.fetch_price_history(
        tickers, "2023-07-28", make_price_provider(), target
    )
    assert rows_of(fetched.rows, "ticker", "close") == [("AAA", 2.016)] * 2
    assert rows_of(fetched.report) == [("NONE",)]


def test_http_transport_returns_response_on_success_error_and_timeout(monkeypatch):
    def fake_urlopen(request, timeout):
        assert list(request.unredirected_hdrs) == ["Authorization"] and timeout == 30
        if request.full_url.endswith("slow"):
            raise TimeoutError
        if request.full_url.endswith("busy"):
            raise urllib.error.HTTPError(
                request.full_url, 503, "busy", {}, io.BytesIO(b"later")
            )
        links = {"Link": '<https://code.example/2>; rel="next"'}
        return urllib.response.addinfourl(
            io.BytesIO(b"[]"), links, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    headers = {"Authorization": "Bearer made-up"}
    responses = [
        HttpTransport()(Request(f"https://code.example/{path}", headers, 1, {}))
        for path in ("fine", "busy", "slow")
    ]
    assert responses == [
        Response(200, "[]", True),
        Response(503, "later"),
        Response(None, None),
    ]
    assert "made-up" not in repr(Service(URL, headers))


def test_task_limits_requests_and_large_responses_held_in_memory(spark):
    def transport(request):
        rows = [obj for obj in gc.get_objects() if type(obj) is dict and "cargo" in obj]
        num_responses = sum("body" in row for row in rows)
        return Response(
            200, f"{len(rows) - num_responses} {num_responses} ".ljust(400_000)
        )

    requests = spark.range(20).selectExpr("id AS owner", "array(id) AS cargo")
    service = Service("replay:/{owner}", transport=transport, connections=1)
    responses = fetch(requests, ["owner", "cargo"], service).collect()
    assert sorted(row.owner for row in responses) == list(range(20))
    assert max(int(count) for row in responses for count in row.body.split()) <= 6
