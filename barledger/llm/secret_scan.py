"""Regex-based secret scanning with a trigram index as a prefilter.

A rule runs only on the texts whose postings satisfy its trigram query. A rule without required
trigrams, such as a run of hex digits, runs on every text.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barledger.llm import trigrams
from barledger.llm.rows import keyed_texts
from barledger.scratch import materialize


class SecretRule(NamedTuple):
    """A detection rule whose regex must use syntax common to Python and Java.

    A match is dropped if its capture group `value_group` has fewer than `min_length` characters.
    A dropped match still consumes its span of the text.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 0


# Password and token assignments, cloud access key ids, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Documented formats of other common credentials.
EXTRA_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("code_host_token", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("cloud_api_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]{3,}@"),
)

RULES = (*BASE_RULES, *EXTRA_RULES)


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return one row per secret: `doc_id`, `kind`, `start` and `end` (code points, end exclusive).

    Each rule reports its leftmost non-overlapping matches; matches from different rules may overlap.
    Null and empty texts have no matches. Rows with the same id and text are deduplicated, and null
    ids are preserved. Pass the stored result of `index_documents` as `index` to try new rules
    without reindexing; otherwise only the trigrams that the rules need are indexed.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each its own kind")
    if any(trigrams.min_match_length(rule.pattern) == 0 for rule in rules):
        raise ValueError("a rule must not match the empty text")
    queries = {rule.kind: trigrams.build_trigram_query(rule.pattern) for rule in rules}
    queries = {
        kind: query for kind, query in queries.items() if query != trigrams.MATCH_ALL
    }

    texts = keyed_texts(docs, id_col, text_col)
    if queries:
        if index is None:
            query_trigrams = set().union(*map(trigrams.trigrams_of, queries.values()))
            index = trigrams.build_trigram_index(texts, query_trigrams)
        candidates = materialize(
            trigrams.find_matching_keys(index, queries), "secret-candidates"
        )
        texts = texts.join(candidates, "key", "left")

    def is_candidate(rule: SecretRule) -> Column:
        return (
            F.array_contains("passed", rule.kind)
            if rule.kind in queries
            else F.lit(True)
        )

    rule_matches = [
        F.when(is_candidate(rule), _extract_matches(rule)) for rule in rules
    ]
    return _compute_match_offsets(
        texts.select("key", F.explode(F.array(*rule_matches)).alias("found"))
    )


def index_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Build a full trigram index. Store it sorted by `trigram` to enable data skipping."""
    return trigrams.build_trigram_index(keyed_texts(docs, id_col, text_col))


def _extract_matches(rule: SecretRule) -> Column:
    """Return the rule's matches, each with its preceding text, or null if there are none."""
    pattern = F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split("text", pattern).alias("before"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.value_group).alias("value"),
    )
    matches = F.struct(
        F.lit(rule.kind).alias("kind"),
        F.lit(rule.min_length).alias("min_length"),
        segments.alias("pieces"),
    )
    return F.when(F.regexp_like("text", pattern), matches)


def _compute_match_offsets(matches: DataFrame) -> DataFrame:
    """Compute match offsets as a running sum of segment lengths, as Spark does not report them."""
    segments = matches.select("key", "found.*").select(
        "key", "kind", "min_length", F.posexplode("pieces").alias("nth", "piece")
    )
    segment_lengths = segments.filter(F.col("piece.match").isNotNull()).select(
        "key",
        "kind",
        "nth",
        F.length("piece.before").alias("gap"),
        F.length("piece.match").alias("length"),
        (F.length("piece.value") >= F.col("min_length")).alias("long_enough"),
    )
    cumulative_window = Window.partitionBy("key", "kind").orderBy("nth")
    return (
        segment_lengths.distinct()
        .withColumn(
            "end", F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
        )
        .filter("long_enough")
        .select(
            "key.doc_id", "kind", (F.col("end") - F.col("length")).alias("start"), "end"
        )
    )
