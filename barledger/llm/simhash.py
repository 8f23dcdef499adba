"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Two fingerprints within d bits are within d // m bits in at least one of m segments (Norouzi,
Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each segment has
a hash table of its values. A fingerprint probes the small Hamming ball around each of its segments,
and the resulting candidates are verified on all 64 bits.

Fingerprints are deduplicated before the search. Skewed buckets are split into tiles of bounded
size, and each task emits only enough edges to keep its components connected, not all pairs.

The joins use sort-merge hints because both sides grow with the corpus. Spark estimates the size of
exploded rows from their source file, and would otherwise broadcast millions of probes.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger.llm.rows import (
    document_key,
    filter_by_keys,
    keyed_texts,
    split_batches_by_size,
)
from barledger.operators.graph import connected_components, solve_batches
from barledger.operators.partitioning import join_summary
from barledger.scratch import materialize

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_535
_TILE_SIDE = 1024
_LINKS_PER_BATCH = 250_000


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    segments: int = 2,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (64 bits in a long) and `component_id` for every input row.

    Fingerprints are linked if they differ in at most `max_distance` bits, and `component_id` is the
    smallest id in the connected component. Null and empty texts have fingerprint zero and are linked
    like any other. Duplicate rows get the same result; a component with only null ids has a null id.
    `segments` does not affect the result: more segments mean fewer probes but larger buckets.
    """
    groups = _assign_groups(
        docs, id_col, text_col, shingle_words, max_distance, segments
    )
    return groups.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    segments: int = 2,
) -> DataFrame:
    """Keep exactly one row per `simhash_groups` group: the one with the smallest id."""
    groups = _assign_groups(
        docs, id_col, text_col, shingle_words, max_distance, segments
    )
    canonical_keys = (
        groups.filter(F.col("key") == F.col("first")).select("key").distinct()
    )
    return filter_by_keys(docs, document_key(id_col, text_col), canonical_keys)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def link_fingerprints(
    unique_fingerprints: DataFrame, max_distance: int, segments: int
) -> DataFrame:
    """Return edges (`node`, `root`) with the same connectivity as all pairs within `max_distance`."""
    if not 2 <= segments <= _FINGERPRINT_BITS or max_distance < 0:
        raise ValueError(
            "segments must lie between 2 and 64, and the distance not below 0"
        )
    entries = _table_entries(unique_fingerprints, segments)
    bucket_sizes = (
        entries.groupBy("cell").agg(F.count("*").alias("entries")).hint("merge")
    )
    probes = join_summary(
        _generate_probes(entries, max_distance // segments, segments),
        bucket_sizes,
        "cell",
    )
    # Skip probes whose only candidate is their own fingerprint.
    probes = probes.filter((F.col("flipped") != 0) | (F.col("entries") > 1))
    probes = materialize(probes.select("cell", "fingerprint", "entries"), "probes")
    return _build_tiles(entries, probes).mapInArrow(
        lambda tiles: solve_batches(_find_similar_pairs(tiles, max_distance)),
        "node long, root long",
    )


def _assign_groups(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int,
    max_distance: int,
    segments: int,
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with its group's canonical key as `first`."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            hashes = [
                fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": pa.array(hashes, pa.int64())}
            )

    texts = keyed_texts(docs, id_col, text_col).withColumn(
        "text", F.col("text").cast("binary")
    )
    schema = texts.select("key", F.lit(0).cast("long").alias("fingerprint")).schema
    fingerprints = materialize(
        texts.mapInArrow(compute_fingerprints, schema), "fingerprints"
    )
    null_ids_last = F.struct(F.isnull("key.doc_id").alias("no_id"), "key")
    unique_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min(null_ids_last).alias("first")
    )
    unique_fingerprints = materialize(unique_fingerprints, "distinct-fingerprints")

    roots = connected_components(
        link_fingerprints(unique_fingerprints, max_distance, segments)
    ).hint("merge")
    components = unique_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = components.withColumn("root", F.coalesce("root", "fingerprint"))
    canonical_keys = (
        components.groupBy("root")
        .agg(F.min("first")["key"].alias("first"))
        .hint("merge")
    )
    labels = join_summary(components.drop("first"), canonical_keys, "root").select(
        "fingerprint", "first"
    )
    return fingerprints.join(labels.hint("merge"), "fingerprint")


def _table_entries(unique_fingerprints: DataFrame, segments: int) -> DataFrame:
    """Return one row per fingerprint and segment, in bucket `cell` = (segment << 32) + value."""
    boundaries = [
        _FINGERPRINT_BITS * segment // segments for segment in range(segments + 1)
    ]
    buckets = [
        F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << high - low) - 1)
        + (segment << 32)
        for segment, (low, high) in enumerate(zip(boundaries, boundaries[1:]))
    ]
    return unique_fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("cell")
    )


def _generate_probes(entries: DataFrame, radius: int, segments: int) -> DataFrame:
    """Generate probes for buckets within `radius` bits. In each pair, the higher probes the lower."""
    max_segment_bits = -(-_FINGERPRINT_BITS // segments)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range(radius + 1)
        for bits in combinations(range(max_segment_bits), num_flips)
    ]
    flip_mask = F.explode(
        F.expr(f"array({', '.join(f'{mask}L' for mask in flip_masks)})")
    )
    target_bucket = F.col("cell").bitwiseXOR(F.col("flipped"))
    probes = entries.withColumn("flipped", flip_mask).filter(
        target_bucket <= F.col("cell")
    )
    return probes.withColumn("cell", target_bucket)


def _build_tiles(entries: DataFrame, probes: DataFrame) -> DataFrame:
    """Group `entries` and `probes` into tiles that cover each pair in a bucket exactly once."""
    grids = probes.groupBy("cell").agg(
        F.ceil(F.max("entries") / _TILE_SIDE).alias("rows"),
        F.ceil(F.count("*") / _TILE_SIDE).alias("columns"),
    )
    members = entries.withColumn("is_entry", F.lit(True)).unionByName(
        probes.select("cell", "fingerprint", F.lit(False).alias("is_entry"))
    )
    is_entry = F.col("is_entry")

    def explode_tile_indices(count_col: str, is_hash_partitioned: Column) -> Column:
        hashed_index = F.array(F.pmod(F.xxhash64("fingerprint"), F.col(count_col)))
        all_indices = F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)
        return F.explode(
            F.when(is_hash_partitioned, hashed_index).otherwise(all_indices)
        )

    return (
        join_summary(members, grids.hint("merge"), "cell")
        .withColumn("row", explode_tile_indices("rows", is_entry))
        .withColumn("column", explode_tile_indices("columns", ~is_entry))
        .groupBy("cell", "row", "column")
        .agg(
            F.collect_list(F.when(is_entry, F.col("fingerprint"))).alias("entries"),
            F.collect_list(F.when(~is_entry, F.col("fingerprint"))).alias("probes"),
        )
        .select("entries", "probes")
    )


def _find_similar_pairs(
    tiles: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare full fingerprints and yield pairs within `max_distance` in bounded-size batches."""
    pairs, num_buffered = [], 0
    for batch in tiles:
        for entry_list, probe_list in zip(batch["entries"], batch["probes"]):
            entries = entry_list.values.to_numpy()
            probes = probe_list.values.to_numpy()
            distances = np.bitwise_count((entries[:, None] ^ probes).view(np.uint64))
            rows, columns = np.nonzero((distances <= max_distance) & (distances > 0))
            if len(rows):
                pairs.append(np.stack([entries[rows], probes[columns]]))
                num_buffered += len(rows)
            if num_buffered >= _LINKS_PER_BATCH:
                yield pa.record_batch(list(np.hstack(pairs)), names=["entry", "probe"])
                pairs, num_buffered = [], 0
    if pairs:
        yield pa.record_batch(list(np.hstack(pairs)), names=["entry", "probe"])
