import hashlib
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from barledger.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    sha256_bytes,
)
from barledger.llm.queries import exact_copies
from barledger.sql_equivalents import equivalent_sql
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, to_sorted_tuples
from tests.support import assert_same_rows

LONG_TEXT = "word " * 200_000
ROWS = [
    *[
        (1, "a b"),
        (2, "a \t\r\n\v\f b"),
        (3, "a\nb"),
        (4, " a b"),
        (5, "A b"),
        (6, "a\u00a0b"),
    ],
    *[(7, None), (8, ""), (9, " "), (10, "\n\n")],
    *[(11, LONG_TEXT + "x"), (12, LONG_TEXT + "y"), (13, LONG_TEXT + " x")],
    *[(14, "twice"), (14, "twice"), (14, "same id"), (None, "a b"), (None, "no id")],
    *[(100 + i, "hot") for i in range(300)],
]


def reference_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        keep_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )


@pytest.mark.parametrize("digest", [sha256_bytes, F.length], ids=["sound", "colliding"])
def test_groups_by_full_text_regardless_of_hash_collisions(spark, digest):
    result_df = exact_duplicates(documents(spark, ROWS), digest=digest)
    assert to_sorted_tuples(result_df) == sorted(reference_dedup(ROWS), key=repr)


def test_dedup_keeps_one_unchanged_row_per_group(spark):
    deduped_rows = drop_exact_duplicates(documents(spark, ROWS)).collect()
    assert sorted(row.doc_id or 0 for row in deduped_rows) == [
        0,
        1,
        4,
        5,
        6,
        7,
        9,
        11,
        12,
        14,
        14,
        100,
    ]
    assert all(
        row[:2] in ROWS and row[3:] == CONFLICTING_COLUMNS for row in deduped_rows
    )


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_exact_copies_query_matches_sql_equivalent(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(equivalent_sql("exact_copies")).to_arrow_table()
    assert_same_rows(exact_copies(spark, sample_dir), expected)
