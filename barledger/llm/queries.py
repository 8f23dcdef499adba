"""Queries that run the training-data operators on the tables in a dataset directory.

Where an operator's full output is large, such as token ids or spans, the query returns counts and
digests that can be used to compare runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barledger.llm import bpe, mixing, neighbours, secret_scan
from barledger.llm.exact_dedup import exact_duplicates
from barledger.llm.html_text import extract_main_text
from barledger.llm.license_templates import BASE_PHRASES
from barledger.llm.licenses import scan_licenses
from barledger.llm.quality import score_quality
from barledger.llm.recall import search_to_recall
from barledger.llm.simhash import simhash_groups
from barledger.sources.files import table_path

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def is_holdout() -> Column:
    """Flag the third of the documents whose labels are held out to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that are labelled good and not held out. No other labels are used."""
    labels = read(spark, data_dir, "labels")
    return labels.filter((F.col("quality") == 1) & ~is_holdout()).select("doc_id")


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the 50k byte-level BPE tokenizer from `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.load_tokenizer(f"{directory}/byte_bpe_50k.json")


def build_default_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix with a 1.5x corpus budget, cyclic source weights 5, 2, 1 and at most 2 epochs."""
    corpus = mixing.measure_corpus(docs)
    weights = mixing.assign_cyclic_weights(corpus, [5, 2, 1])
    return mixing.mix_sources(corpus, weights, budget=1.5, max_epochs=2)


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Replace the decoded text with its SHA-256 digest and add a digest of the token ids."""
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, probability of being good and predicted label."""
    scores = score_quality(
        read(spark, data_dir, "documents"), trusted_documents(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = load_default_tokenizer(tokenizer_dir)
    encoded = bpe.encode_texts(
        read(spark, data_dir, "documents"), tokenizer, decode_again=True
    )
    return with_token_digests(encoded).drop("token_ids")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return exact_duplicates(read(spark, data_dir, "documents"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document mentions the three most common licenses, and all licenses found.

    `score` is the document's highest span score, or 0 if it has no spans.
    """
    base_names = [phrase.name for phrase in BASE_PHRASES]
    base_spans = F.filter("spans", lambda span: span["template"].isin(base_names))

    def format_labels(labels_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels_col)), ",")

    scanned = scan_licenses(read(spark, data_dir, "documents")).withColumn(
        "base", base_spans
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("spans.label").alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each id divisible by 20, return the approximate top 20 other rows by inner product."""
    embeddings = read(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    graph = neighbours.build_graph(embeddings)
    return search_to_recall(graph, queries, 20, exclude_self=True).neighbours


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of base kinds."""
    docs = read(spark, data_dir, "documents")
    kinds = [rule.kind for rule in secret_scan.RULES]
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    span = F.struct(
        "start",
        F.array_position(F.lit(kinds), F.col("kind")).alias("rule"),
        F.concat_ws(":", "kind", "start", "end").alias("written"),
    )

    def format_spans(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["written"], ",")

    counts = [
        F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in base_kinds
    ]
    base_spans = format_spans(F.when(F.col("kind").isin(base_kinds), span)).alias(
        "base"
    )
    secrets_by_doc = secret_scan.find_secrets(docs).groupBy("doc_id")
    secrets_by_doc = secrets_by_doc.agg(
        *counts, base_spans, format_spans(span).alias("spans")
    )
    return (
        docs.select("doc_id")
        .join(secrets_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            *(
                F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}")
                for kind in base_kinds
            ),
            F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
            F.coalesce("spans", F.lit("")).alias("spans"),
        )
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash_groups(
        read(spark, data_dir, "documents"),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source target and how many words it contributes to the default mix."""
    return build_default_mix(read(spark, data_dir, "documents")).report()
