"""Detect license names and notices using n-gram matching and diagonal voting.

Each word n-gram in a text is hashed and joined to its occurrences in the templates. A match votes
for its diagonal: its text position minus its template position. A verbatim copy puts all its votes
on one diagonal, and each inserted or deleted word shifts later votes to a neighbouring one.
Neighbouring diagonals are therefore merged, and the merged span is verified against the template.

Texts are scanned once, and only the matches are shuffled.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barledger.llm.license_templates import TEMPLATES, LicenseTemplate
from barledger.llm.rows import keyed_texts
from barledger.scratch import materialize

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD_PATTERN = "[a-z\x80-\U0010ffff0-9]+"

# Names are matched on bigrams and must match exactly. Notices use longer n-grams; otherwise every
# "of the" in the corpus would match.
_NAME_GRAM, _NOTICE_GRAM = 2, 4
_MIN_NOTICE_WORDS = 8

# Bounds the size of the broadcast template n-grams, at about 100 bytes per word.
_MAX_TEMPLATE_WORDS = 1_000_000


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    max_shift: int = 8,
    min_score: float = 0.75,
) -> DataFrame:
    """Return `doc_id`, `n_words` and license `spans` for every input row, including duplicates.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each span has
    `start` and `end` (zero-based word offsets, end exclusive), `template`, `label` and `score`:
    the number of words matched in order, divided by the longer of the span and template lengths.

    Templates shorter than eight words must match verbatim; all occurrences are reported, including
    overlaps. Longer templates allow insertions or deletions of up to `max_shift` words at a time
    and must reach `min_score`. Null and empty texts have no words or spans; null ids are preserved.
    """
    template_ngrams = _template_ngrams(docs.sparkSession, templates)
    texts = keyed_texts(docs, id_col, text_col)
    scan_results = materialize(_match_ngrams(texts, template_ngrams), "license-hits")

    matches = scan_results.filter(F.col("template").isNotNull())
    spans = _verify_alignments(_merge_diagonals(matches, max_shift), min_score)
    spans_by_doc = spans.groupBy("key").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    return (
        scan_results.filter("opens_text")
        .join(materialize(spans_by_doc, "license-spans"), "key", "left")
        .select("key.doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans"))
    )


def _rolling_ngrams(texts: DataFrame) -> DataFrame:
    """Explode `text` into one row per word position and n-gram width.

    A text with no words still produces one row per width, with a null position.
    """
    words = F.regexp_extract_all(
        F.translate("text", _UPPER_CASE, _UPPER_CASE.lower()), F.lit(_WORD_PATTERN), 0
    )
    shifted = [
        F.slice("words", offset + 1, F.size("words")) for offset in range(_NOTICE_GRAM)
    ]
    lookahead = [F.col("ahead")[str(offset)] for offset in range(_NOTICE_GRAM)]
    is_name = F.col("width") == _NAME_GRAM

    def apply_to_ngram(func) -> Column:
        return F.when(is_name, func(*lookahead[:_NAME_GRAM])).otherwise(
            func(*lookahead)
        )

    return (
        texts.select("key", words.alias("words"))
        .withColumn("n_words", F.size("words").cast("long"))
        .select(
            "key",
            "n_words",
            F.posexplode_outer(F.arrays_zip(*shifted)).alias("at", "ahead"),
        )
        .withColumn("width", F.explode(F.lit([_NAME_GRAM, _NOTICE_GRAM])))
        .withColumn("hash", apply_to_ngram(lambda *ngram: F.xxhash64("width", *ngram)))
        .withColumn("gram", apply_to_ngram(lambda *ngram: F.concat_ws(" ", *ngram)))
    )


def _template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    lengths = [
        len(re.findall(_WORD_PATTERN, template.text.lower())) for template in templates
    ]
    if not lengths or min(lengths) < _NAME_GRAM or sum(lengths) > _MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates need 2 words each and {_MAX_TEMPLATE_WORDS} in all at most"
        )
    template_structs = [
        F.struct(
            F.struct(F.lit(name).alias("name"), F.lit(label).alias("label")).alias(
                "key"
            ),
            F.lit(text).alias("text"),
        )
        for name, label, text in templates
    ]
    ngrams = _rolling_ngrams(
        spark.range(1, numPartitions=1).select(F.inline(F.array(*template_structs)))
    )
    length = F.col("n_words")
    expected_width = F.when(length < _MIN_NOTICE_WORDS, _NAME_GRAM).otherwise(
        _NOTICE_GRAM
    )
    is_valid_ngram = (F.col("width") == expected_width) & (
        F.col("at") + F.col("width") <= length
    )
    return ngrams.filter(is_valid_ngram).select(
        "hash",
        F.col("gram").alias("template_gram"),
        F.col("at").alias("template_at"),
        F.struct("key.name", "key.label", length.alias("length"), "width").alias(
            "template"
        ),
    )


def _match_ngrams(texts: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Join text and template n-grams by hash, comparing their words to rule out collisions.

    Every text also gets one row flagged `opens_text`, so texts without matches are preserved.
    """
    is_first_ngram = (F.coalesce("at", F.lit(0)) == 0) & (F.col("width") == _NAME_GRAM)
    matched_template = F.when(
        F.col("gram") == F.col("template_gram"), F.col("template")
    )
    ngram_index = template_ngrams.groupBy("hash").agg(
        F.collect_list(F.struct("template", "template_at", "template_gram")).alias(
            "places"
        )
    )
    return (
        _rolling_ngrams(texts)
        .join(F.broadcast(ngram_index), "hash", "left")
        .filter(is_first_ngram | F.col("places").isNotNull())
        .select("*", F.posexplode_outer("places").alias("nth", "place"))
        .select("*", "place.*")
        .select(
            "key",
            "n_words",
            "at",
            "template_at",
            matched_template.alias("template"),
            (is_first_ngram & (F.coalesce("nth", F.lit(0)) == 0)).alias("opens_text"),
        )
    )


def _merge_diagonals(matches: DataFrame, max_shift: int) -> DataFrame:
    """Return one row per run of neighbouring diagonals, with `votes` sorted by text position."""
    diagonals = matches.groupBy(
        "key", "template", (F.col("at") - F.col("template_at")).alias("diagonal")
    ).agg(F.collect_set(F.struct("at", "template_at")).alias("votes"))
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    max_gap = F.when(F.col("template.width") == _NOTICE_GRAM, max_shift).otherwise(0)
    starts_run = F.col("diagonal") - F.lag("diagonal").over(window) > max_gap
    return (
        diagonals.withColumn("starts_run", starts_run)
        .withColumn("run", F.count_if("starts_run").over(window))
        .groupBy("key", "template", "run")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
    )


def _verify_alignments(runs: DataFrame, min_score: float) -> DataFrame:
    """Align each run with its template and keep the spans that meet the score threshold.

    Each vote contributes only the words that are new in both the text and the template.
    """
    width = F.col("template.width")

    def build_state(
        text_pos: Column, template_pos: Column, n_matched: Column
    ) -> Column:
        return F.struct(
            text_pos.alias("at"),
            template_pos.alias("template_at"),
            n_matched.alias("shared"),
        )

    def extend_alignment(acc: Column, vote: Column) -> Column:
        n_added = F.least(
            width, vote["at"] - acc["at"], vote["template_at"] - acc["template_at"]
        )
        next_state = build_state(
            vote["at"], vote["template_at"], acc["shared"] + n_added
        )
        return F.when(n_added > 0, next_state).otherwise(acc)

    aligned = runs.withColumn(
        "last",
        F.aggregate("votes", build_state(-width, -width, F.lit(0)), extend_alignment),
    )
    start = F.col("votes")[0]["at"]
    end = F.col("last.at") + width
    span = F.struct(
        start.cast("long").alias("start"),
        end.cast("long").alias("end"),
        F.col("template.name").alias("template"),
        F.col("template.label").alias("label"),
        (F.col("last.shared") / F.greatest(end - start, "template.length")).alias(
            "score"
        ),
    )
    threshold = F.when(width == _NOTICE_GRAM, min_score).otherwise(1.0)
    return aligned.withColumn("span", span).filter(F.col("span.score") >= threshold)
