"""Helpers for selecting, keying and deduplicating corpus rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"
# In Spark regexes, \S matches anything except the six whitespace characters above.
WORD_PATTERN = r"\S+"

_TARGET_BATCH_BYTES = 2 << 20


def column(name: str) -> Column:
    """Return a column reference, quoted so that the name may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_of(name: str) -> Column:
    return F.coalesce(column(name).cast("string"), F.lit(""))


def document_key(id_col: str, *content_cols: str) -> Column:
    """Build a non-null join key that distinguishes documents with null or duplicate ids."""
    content_hash = F.xxhash64(*map(text_of, content_cols))
    return F.struct(column(id_col).alias("doc_id"), content_hash.alias("content"))


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        document_key(id_col, text_col).alias("key"), text_of(text_col).alias("text")
    )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return `key` and one full `row` struct per key, deduplicating map-side before the shuffle."""
    # Match the nullable fields of stored keys. Otherwise a join would add a cast and reshuffle.
    key = key.cast(docs.select(key).schema.toNullable()[0].dataType)
    rows = docs.select(
        key.alias("key"), F.struct(*map(column, docs.columns)).alias("row")
    )
    dedup_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    ranked = rows.withColumn("rank", F.row_number().over(dedup_window))
    return ranked.filter(F.col("rank") == 1).drop("rank")


def filter_by_keys(docs: DataFrame, key: Column, keys_to_keep: DataFrame) -> DataFrame:
    """Return one full row of `docs` per `key` in `keys_to_keep`, whose keys must be distinct."""
    return (
        deduplicate_by_key(docs, key)
        .join(keys_to_keep.select("key"), "key")
        .select("row.*")
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], name: str
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with a few megabytes of column `name` each."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy(), dtype=np.int64
        )
        start_rows = np.flatnonzero(
            np.diff(end_offsets // _TARGET_BATCH_BYTES, prepend=-1)
        )
        for start, stop in zip(start_rows, [*start_rows[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)
