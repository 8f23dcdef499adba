"""A trigram inverted index, and translation of regular expressions into Boolean index queries.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). A query is a necessary
condition: every text that the pattern matches satisfies it. Trigrams are lowercased, so one
index serves both case-sensitive and case-insensitive patterns.
"""

import operator
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from itertools import product
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A subpattern that expands to more strings than this is treated as matching anything. This
# makes the query less selective but never causes false negatives.
_MAX_EXACT_STRINGS = 8
_CHUNK_SIZE = 128


class Clause(NamedTuple):
    """A Boolean clause: the AND of `parts` if `needs_all` is true, otherwise their OR."""

    needs_all: bool
    parts: frozenset


Query = Clause | str
MATCH_ALL = Clause(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the query a text must satisfy to match `pattern`; `MATCH_ALL` if unconstrained."""
    return _as_query(_analyse_sequence(syntax.parse(pattern)))


def min_match_length(pattern: str) -> int:
    return syntax.parse(pattern).getwidth()[0]


def trigrams_of(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def build_trigram_index(
    texts: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build postings (`trigram`, `key`) from a DataFrame of `key` and `text`.

    Without a vocabulary, every ASCII trigram is indexed, so the stored index supports any pattern.
    """
    # Short byte chunks keep the cost linear: indexing by code point scans from the string's start.
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("bytes"), F.lit(1)), F.lit(_CHUNK_SIZE)
    )
    chunks = F.transform(
        starts, lambda start: F.substring("bytes", start, _CHUNK_SIZE + 2)
    )
    trigram = F.substring("stretch", F.col("at"), 3).cast("string")
    if vocabulary is None:
        should_index = trigram.rlike(r"\A\p{ASCII}{3}\z")
    else:
        case_variants = (product(*zip(term, term.upper())) for term in vocabulary)
        should_index = trigram.isin(
            sorted({"".join(chars) for variants in case_variants for chars in variants})
        )
    return (
        texts.select("key", F.col("text").cast("binary").alias("bytes"))
        .select("key", F.explode_outer(chunks).alias("stretch"))
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.lit(_CHUNK_SIZE))))
        .filter(should_index)
        .select(F.lower(trigram).alias("trigram"), "key")
        .distinct()
    )


def find_matching_keys(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `key` that satisfies any query, with the matching query names in `passed`."""
    query_trigrams = sorted(set().union(*map(trigrams_of, queries.values())))
    trigrams_by_key = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("key")
        .agg(F.collect_set("trigram").alias("held"))
    )
    matched_names = [
        F.when(_to_predicate(query), F.lit(name)) for name, query in queries.items()
    ]
    results = trigrams_by_key.select(
        "key", F.array_compact(F.array(*matched_names)).alias("passed")
    )
    return results.filter(F.size("passed") > 0)


def _to_predicate(query: Query) -> Column:
    if isinstance(query, str):
        return F.array_contains("held", query)
    predicates = map(
        _to_predicate, sorted(query.parts, key=lambda part: sorted(trigrams_of(part)))
    )
    return reduce(operator.and_ if query.needs_all else operator.or_, predicates)


def _build_clause(needs_all: bool, queries: Iterable[Query]) -> Query:
    parts = set()
    for query in queries:
        same_operator = isinstance(query, Clause) and query.needs_all == needs_all
        parts |= query.parts if same_operator else {query}
    if MATCH_ALL in parts:
        return MATCH_ALL
    return parts.pop() if len(parts) == 1 else Clause(needs_all, frozenset(parts))


def _as_query(known: set[str] | Query) -> Query:
    """Convert a subpattern's exact match set to a query; return an existing query unchanged."""
    if not isinstance(known, set):
        return known
    return _build_clause(
        False,
        (_build_clause(True, (s[i : i + 3] for i in range(len(s) - 2))) for s in known),
    )


def _analyse_sequence(items: Iterable[tuple]) -> set[str] | Query:
    conjuncts, exact_strings = [], {""}
    for opcode, argument in items:
        analysis = _analyse_item(opcode, argument)
        if not isinstance(analysis, set):
            conjuncts += [exact_strings, analysis]
            exact_strings = {""}
        elif len(exact_strings) * len(analysis) > _MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            exact_strings = analysis
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in analysis
            }
    return (
        _build_clause(True, map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyse_item(opcode, argument) -> set[str] | Query:
    match opcode:
        case syntax.LITERAL if argument < 128:
            return {chr(argument).lower()}
        case syntax.RANGE if argument[1] - argument[0] < _MAX_EXACT_STRINGS:
            return _analyse_alternation(
                [
                    _analyse_item(syntax.LITERAL, c)
                    for c in range(argument[0], argument[1] + 1)
                ]
            )
        case syntax.IN:
            return _analyse_alternation([_analyse_item(*member) for member in argument])
        case syntax.BRANCH:
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in argument[1]]
            )
        case syntax.SUBPATTERN:
            return _analyse_sequence(argument[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, subpattern = argument
            if min_repeats > 0:
                return _as_query(
                    _analyse_sequence(list(subpattern) * min(min_repeats, 3))
                )
            return (
                _analyse_alternation([{""}, _analyse_sequence(subpattern)])
                if max_repeats == 1
                else MATCH_ALL
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
    return MATCH_ALL


def _analyse_alternation(branches: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(branch, set) for branch in branches):
        exact_strings = set().union(*branches)
        return (
            exact_strings
            if len(exact_strings) <= _MAX_EXACT_STRINGS
            else _as_query(exact_strings)
        )
    return _build_clause(False, map(_as_query, branches))
