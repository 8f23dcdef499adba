import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barledger.llm.queries import secret_spans
from barledger.llm.secret_scan import (
    EXTRA_RULES,
    SecretRule,
    find_secrets,
    index_documents,
)
from barledger.llm.trigrams import (
    MATCH_ALL,
    find_matching_keys,
    build_trigram_query,
    trigrams_of,
)
from tests.llm.corpus import documents, read_sample_table, to_sorted_tuples

# Unoptimised versions of the base rules: match first, then filter by minimum length.
REFERENCE_RULES = [
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", "[0-9a-f]+", 0, 32),
]
# All credentials below are fake test data.
ROWS = [
    (1, "é😀 PassWord = 'made-up-value' ApiKey:made/up+too api_key=short"),
    (2, "token=token: the-first-match-uses-this-up secret=12345678"),
    (
        3,
        f"AKIA{'X' * 12} AKIA{'X' * 11} akia{'x' * 20} {'a' * 31} {'b' * 32} token={'0f' * 20}",
    ),
    (
        4,
        f"ghp_{'x' * 36} -----BEGIN RSA PRIVATE KEY----- https://me:made-up@host.example/",
    ),
    (5, "pas ass ssw swo wor ord = only-its-trigrams"),
    (6, "wörd " * 200_000 + "passwd=at-the-very-end"),
    *[
        (10 + offset, " " * (120 + offset) + "secret=across-stretches")
        for offset in range(10)
    ],
    *[
        (7, None),
        (8, ""),
        (9, "token=repeated-row"),
        (9, "token=repeated-row"),
        (None, "c" * 40),
    ],
]


def reference_scan(text, rules):
    matches = [
        (match.start(), rule_idx, match.end(), rule.kind)
        for rule_idx, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.value_group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, part) for part in query.parts
    )


@pytest.mark.parametrize("stored_index", [False, True])
def test_spans_match_full_scan(spark, stored_index):
    docs_df = documents(spark, ROWS)
    rules = [*REFERENCE_RULES, *EXTRA_RULES]
    result_df = find_secrets(
        docs_df, index=index_documents(docs_df) if stored_index else None
    )
    expected = {
        (doc_id, *span) for doc_id, text in ROWS for span in reference_scan(text, rules)
    }
    assert to_sorted_tuples(result_df) == sorted(expected, key=repr)


def test_trigram_index_prefilters_candidate_documents(spark):
    index = index_documents(documents(spark, ROWS[:5]))
    candidates_df = find_matching_keys(
        index, {"password": build_trigram_query("(?i)password")}
    )
    assert to_sorted_tuples(candidates_df, "key.doc_id") == [(1,), (5,)]


def test_trigram_query_contains_required_trigrams():
    assert trigrams_of(build_trigram_query("AKIA[A-Z0-9]+")) == {"aki", "kia"}
    alternation_query = build_trigram_query(r"(abc|xyz)\d+end")
    assert matches_query("end xyz", alternation_query) and not matches_query(
        "abc xyz", alternation_query
    )
    for pattern in ("[0-9a-f]{32,}", "abc|x", "(abc)?d", "(abc)*", "a.c", "[^a]bc"):
        assert build_trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "ab", "bca", "Cab", ".", "[ab]", "[^a]", "[a-c]", r"\b", "é", "(?!b)"]
    ),
    lambda subpatterns: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "(?:{}|{})", "({})?{}", "({})+{}", "{}({})*", "({}){{2,4}}{}"]
        ),
        subpatterns,
        subpatterns,
    ),
    max_leaves=5,
)


@settings(max_examples=300, deadline=None)
@given(
    PATTERNS,
    st.lists(st.sampled_from(["a", "b", "c", "ab", "bca", "Cab", "é"]), max_size=8),
)
def test_trigram_query_has_no_false_negatives(pattern, fragments):
    text = "".join(fragments)
    assert matches_query(text, build_trigram_query(pattern)) or not re.search(
        pattern, text
    )


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(documents(spark, [])).count() == 0


def test_rejects_rule_matching_empty_string(spark):
    with pytest.raises(ValueError, match="empty"):
        find_secrets(documents(spark, []), rules=[SecretRule("any", "a*")])


def test_secret_spans_query_matches_full_scan(spark, sample_dir):
    results_by_id = {
        row.doc_id: row for row in secret_spans(spark, sample_dir).collect()
    }
    for doc in read_sample_table(sample_dir, "documents"):
        spans = reference_scan(doc["text"], REFERENCE_RULES)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == rule.kind for span in spans) for rule in REFERENCE_RULES
        ]
        digest = hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert results_by_id.pop(doc["doc_id"])[1:] == (
            *counts,
            digest,
            serialised_spans,
        )
    assert not results_by_id
