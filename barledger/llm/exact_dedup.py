"""Exact deduplication using skew-safe, salted aggregation.

Identical texts are aggregated in three stages, each grouping by both the digest and the full text:

1. map-side within each task, before the shuffle;
2. per digest and salt, where hot digests have many salts and all others have one;
3. across the salts of each digest.

Each distinct text is therefore shuffled once per task that contains it, and only the partial
aggregates of hot digests carry their text into the second shuffle.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger.llm.rows import (
    WHITESPACE_CHARS,
    document_key,
    filter_by_keys,
    keyed_texts,
)
from barledger.scratch import materialize

Digest = Callable[[Column], Column]

# A digest is hot if it covers at least 1 / _MAX_HOT_DIGESTS of all rows. This caps the number of
# hot digests, which bounds the broadcast size.
_MAX_HOT_DIGESTS = 10_000
_SALT_BUCKETS = 64


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The regex skips single spaces."""
    return F.regexp_replace(
        text, rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<!\x20))", " "
    )


def sha256_bytes(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Digest = sha256_bytes,
) -> DataFrame:
    """Group rows whose texts are identical after whitespace normalisation.

    Returns one row per input row: `doc_id`, `keep_id` (the group's smallest id), `group_size`,
    `kept` and `text_sha256`. Null and empty texts form one group. Duplicate rows each count towards
    `group_size` and get the same result. A null id is kept only if its group has no non-null id.
    The result does not depend on `digest`, since texts are compared in full.
    """
    return _assign_groups(docs, id_col, text_col, digest).select(
        "key.doc_id",
        "keep_id",
        "group_size",
        _is_canonical().alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return exactly one row per `exact_duplicates` group, even if that row is duplicated."""
    canonical = _assign_groups(docs, id_col, text_col, sha256_bytes).filter(
        _is_canonical()
    )
    canonical_keys = canonical.groupBy("digest").agg(F.min("key").alias("key"))
    return filter_by_keys(docs, document_key(id_col, text_col), canonical_keys)


def _is_canonical() -> Column:
    return F.col("key.doc_id").eqNullSafe(F.col("keep_id"))


def _assign_groups(
    docs: DataFrame, id_col: str, text_col: str, digest: Digest
) -> DataFrame:
    texts = keyed_texts(docs, id_col, text_col).withColumn(
        "text", normalise_whitespace(F.col("text"))
    )
    texts = texts.withColumn("digest", digest(F.col("text")))
    doc_digests = materialize(
        texts.select("key", "digest", F.sha2("text", 256).alias("text_sha256")),
        "digests",
    )
    hot_digests = F.broadcast(_find_hot_digests(doc_digests))
    groups = materialize(
        aggregate_duplicate_texts(texts.join(hot_digests, "digest", "left")), "groups"
    )

    # Joining on the digest alone is only safe without hash collisions, so rehash if there are any.
    if not groups.groupBy("digest").count().filter(F.col("count") > 1).isEmpty():
        return _assign_groups(
            docs,
            id_col,
            text_col,
            lambda text: sha256_bytes(F.concat(F.hex(digest(text)), text)),
        )
    hot_rows = doc_digests.join(F.broadcast(groups.filter("hot")), "digest")
    return hot_rows.unionByName(
        doc_digests.join(hot_digests, "digest", "anti").join(groups, "digest")
    )


def _find_hot_digests(doc_digests: DataFrame) -> DataFrame:
    min_count = max(2, math.ceil(doc_digests.count() / _MAX_HOT_DIGESTS))
    hot_digests = (
        doc_digests.groupBy("digest").count().filter(F.col("count") >= min_count)
    )
    return materialize(
        hot_digests.select("digest", F.lit(True).alias("hot")), "hot-digests"
    )


def aggregate_duplicate_texts(texts: DataFrame) -> DataFrame:
    """Run the three-stage aggregation.

    The salt is derived from the partition id, so each task's partial aggregation acts as stage 1.
    """
    is_hot = F.col("hot").isNotNull()
    salted_groups = (
        texts.withColumn("salt", F.when(is_hot, F.spark_partition_id() % _SALT_BUCKETS))
        .groupBy("digest", "hot", "salt", "text")
        .agg(F.min("key.doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    # Unsalted groups are already fully aggregated, so group them by id to avoid shuffling the text.
    surrogate_key = F.when(~is_hot, F.col("keep_id"))
    text_key = F.when(surrogate_key.isNull(), F.col("text"))
    return (
        salted_groups.groupBy(
            "digest", "hot", surrogate_key.alias("id"), text_key.alias("text")
        )
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .select("digest", "hot", "keep_id", "group_size")
    )
