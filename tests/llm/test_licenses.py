import re

import pytest

from barledger.llm.license_templates import NOTICES, LicenseTemplate
from barledger.llm.licenses import scan_licenses
from barledger.llm.queries import license_mentions
from tests.llm.corpus import documents, generate_text, read_sample_table

LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def tokenize(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


NOTICE_WORDS = tokenize(NOTICES[0].text)
TEXTS = {
    "names": "MIT-License, mit\nLICENSE mit mit license; the GNU General Public License",
    "near_names": "mit licensed, émit license, general license, general public x public license",
    "beyond_ascii": "MİT license ÉÉ 😀x",
    "verbatim": " ".join([generate_text(1, 30), *NOTICE_WORDS, *NOTICE_WORDS]),
    "edited": " ".join(
        [*NOTICE_WORDS[:15], "very", "kindly", *NOTICE_WORDS[15:30], *NOTICE_WORDS[33:]]
    ),
    "fragment": " ".join(NOTICE_WORDS[:20]),
    "reordered": " ".join(NOTICE_WORDS[24:] + NOTICE_WORDS[:24]),
    "long": "word " * 200_000 + "apache license",
    "empty": "",
    "null": None,
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [*enumerate(TEXTS.values()), (0, TEXTS["names"]), (None, "mit license")]
    return scan_licenses(documents(spark, rows)).collect()


def get_scan_result(scanned, case_name):
    row = next(row for row in scanned if row.doc_id == list(TEXTS).index(case_name))
    return row.n_words, [
        (span.start, span.end, span.label, span.score) for span in row.spans
    ]


def test_license_names_match_all_exact_occurrences_only(scanned):
    expected_spans = [
        (0, 2, "mit", 1),
        (2, 4, "mit", 1),
        (5, 7, "mit", 1),
        (9, 12, "gpl", 1),
    ]
    assert get_scan_result(scanned, "names") == (12, expected_spans)
    assert get_scan_result(scanned, "near_names") == (11, [])
    assert get_scan_result(scanned, "beyond_ascii") == (4, [])


def test_adjacent_notices_produce_separate_spans(scanned):
    n_words = len(NOTICE_WORDS)
    expected_spans = [
        (30, 30 + n_words, "mit", 1),
        (30 + n_words, 30 + 2 * n_words, "mit", 1),
    ]
    assert get_scan_result(scanned, "verbatim")[1] == expected_spans


def test_merges_nearby_alignment_diagonals_across_edits(scanned):
    n_words = len(NOTICE_WORDS)
    assert get_scan_result(scanned, "edited")[1] == [
        (0, n_words - 1, "mit", (n_words - 3) / n_words)
    ]


@pytest.mark.parametrize("name", ["fragment", "reordered"])
def test_spans_that_fail_verification_are_dropped(scanned, name):
    assert get_scan_result(scanned, name)[1] == []


def test_handles_edge_case_rows(scanned):
    assert get_scan_result(scanned, "long") == (
        200_002,
        [(200_000, 200_002, "apache", 1)],
    )
    assert (
        get_scan_result(scanned, "empty") == get_scan_result(scanned, "null") == (0, [])
    )
    first, duplicate = (row for row in scanned if row.doc_id == 0)
    assert first == duplicate
    assert [len(row.spans) for row in scanned if row.doc_id is None] == [1]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).count() == 0


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="2 words"):
        scan_licenses(
            documents(spark, []), templates=[LicenseTemplate("short", "gpl", "GPL")]
        )


def test_license_mentions_query_matches_naive_search(spark, sample_dir):
    results_by_id = {
        row.doc_id: row for row in license_mentions(spark, sample_dir).collect()
    }
    for doc in read_sample_table(sample_dir, "documents"):
        words, row = tokenize(doc["text"]), results_by_id.pop(doc["doc_id"])
        matches = {
            start: label
            for start in range(len(words))
            for length in (2, 3)
            if (label := LICENSE_NAMES.get(" ".join(words[start : start + length])))
        }
        offset_bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *offset_bounds,
            ",".join(sorted({*matches.values()})),
        )
        assert {*matches.values()} <= {*row.labels.split(",")} and row.score == bool(
            row.labels
        )
    assert not results_by_id
