"""Tests for strict parsing of repository listings. The malformed JSON is synthetic."""

import json

from barledger import schemas
from barledger.sources.listings import check_repos, flatten_repos
from tests.support import make_df, rows_of

RECORD = {
    "id": 7,
    "name": "tides",
    "html_url": "https://code.example/ada/tides",
    "created_at": "2023-06-01T12:00:00Z",
    "updated_at": None,
}


def make_responses_df(spark, *bodies):
    rows = [{"status": 200, "body": body} for body in bodies]
    return make_df(spark, rows, schemas.REPO_RESPONSES)


def test_accepts_only_well_formed_json_arrays(spark):
    bodies = [
        "[1,]",
        "[NaN]",
        "['a']",
        "[01]",
        "[1]]",
        "[1],0]",
        '["a\tb"]',
        "[1] // x",
        '"[1]"',
    ]
    checked_df = check_repos(make_responses_df(spark, *bodies, "[]"))
    expected = [("bad_body", body) for body in sorted(bodies)]
    assert rows_of(checked_df, "reason", "source_text") == expected


def test_duplicate_json_keys_use_last_value(spark):
    body = '[{"id": "x", "name": "old", "owner": {"a": 1, "a": 2}, "id": 3, "na\\u006de": "new"}]'
    assert rows_of(
        flatten_repos(make_responses_df(spark, body)), "id", "project_name"
    ) == [(3, "new")]


def test_invalid_element_keeps_source_text_and_does_not_affect_other_elements(spark):
    invalid = {**RECORD, "id": "7", "name": "x" * 256}
    checked_df = check_repos(
        make_responses_df(spark, json.dumps([RECORD, invalid, None, RECORD]))
    )
    actual = rows_of(checked_df, "element", "field", "reason", "source_text")
    assert [row[:3] for row in actual] == [
        (1, None, None),
        (2, "id", "bad_value"),
        (3, None, "not_object"),
        (4, None, None),
    ]
    assert json.loads(actual[1][3]) == invalid


def test_very_long_string_does_not_invalidate_page(spark):
    body = json.dumps([RECORD, {**RECORD, "id": 8, "description": "x" * 21_000_000}])
    assert rows_of(flatten_repos(make_responses_df(spark, body)), "id") == [(7,), (8,)]
