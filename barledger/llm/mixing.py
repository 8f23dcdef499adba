"""Mix sources to target weights using block-level sampling.

Each source's words are packed into fixed-length blocks. For each output shard, the number of slots
per source is sampled. A source's slots are numbered across shards and mapped to its blocks by a
per-epoch pseudorandom permutation, and the resulting block index is used as the join key.

Sampling uses only word counts, and all randomness comes from seeded hashes, so reruns are
deterministic. Texts are read once to count words and, if requested, once more to be sliced.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger.llm.rows import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    column,
    document_key,
    deduplicate_by_key,
    text_of,
)
from barledger.operators.offsets import with_offsets, with_offsets_by_bucket
from barledger.operators.partitioning import repartition_for_parallelism
from barledger.scratch import materialize

# Number of buckets per source when packing documents, to spread a skewed source across tasks.
_PACKING_BUCKETS = 4096
# Chunk size for numbering a source's draws and shards, also to mitigate skew.
_DRAWS_PER_CHUNK = 16_384
_PERMUTATION_ROUNDS = 32


@dataclass(frozen=True)
class MeasuredCorpus:
    """A corpus with word counts per document and per source.

    `sizes` has `key`, `stream` and `size` per document, and `sources` has the total per source.
    `stream` wraps the source in a struct to make it a null-safe join key.
    """

    docs: DataFrame
    key: Column
    text_col: str
    sizes: DataFrame
    sources: DataFrame


@dataclass(frozen=True)
class Mix:
    """A sampled mix of sources, where `pieces` maps document word ranges to output slots.

    `pieces` has `shard`, `slot_order` (constant within a slot; sorting by it interleaves sources),
    `block_offset`, `epoch`, the document's `key`, and the word range as `first_word` and `n_words`.
    """

    corpus: MeasuredCorpus
    targets: DataFrame
    pieces: DataFrame

    def report(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `source` per document."""
        sampled_counts = self.pieces.groupBy("key").agg(F.sum("n_words").alias("taken"))
        doc_stats = self.corpus.sizes.join(sampled_counts, "key", "left").fillna(
            0, ["taken"]
        )
        return doc_stats.join(self.targets, "stream").select(
            "key.doc_id", "size", "source_size", "target", "taken", "stream.source"
        )

    def documents(self) -> DataFrame:
        """Return each input document once per epoch in which it was sampled.

        Fully sampled documents keep their original text. Partially sampled documents keep only
        the words in sampled blocks, in order and with their trailing whitespace.
        """
        sampled_ranges = self.pieces.groupBy("key", "epoch").agg(
            F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
                "cuts"
            ),
            (F.sum("n_words") == F.max("size")).alias("whole"),
        )
        text = F.col("row")[self.corpus.text_col]
        words = F.regexp_extract_all(
            text, F.lit(f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*"), 0
        )
        slices = F.transform(
            "cuts", lambda span: F.slice("words", span.first_word + 1, span.n_words)
        )
        sampled_text = F.when(F.col("whole"), text).otherwise(
            F.array_join(F.flatten(slices), "")
        )
        sampled_docs = deduplicate_by_key(self.corpus.docs, self.corpus.key).join(
            sampled_ranges, "key"
        )
        columns = [
            (
                sampled_text if name == self.corpus.text_col else F.col("row")[name]
            ).alias(name)
            for name in self.corpus.docs.columns
        ]
        return sampled_docs.withColumn("words", F.when(~F.col("whole"), words)).select(
            columns
        )


def measure_corpus(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MeasuredCorpus:
    """Count words per document and per source, splitting on ASCII whitespace.

    A null source is treated as a separate source, and a null text has no words. Rows are
    deduplicated by id, source and text. Ids may be null.
    """
    source = column(source_col).alias("source")
    key = document_key(id_col, text_col).withField("source", source)
    sizes = docs.select(
        key.alias("key"),
        F.struct(source).alias("stream"),
        F.regexp_count(text_of(text_col), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
    )
    sizes = materialize(sizes.distinct(), "sizes")
    sources = sizes.groupBy("stream").agg(F.sum("size").alias("source_size"))
    return MeasuredCorpus(docs, key, text_col, sizes, materialize(sources, "sources"))


def assign_cyclic_weights(corpus: MeasuredCorpus, weights: list[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    source_order = F.col("source").asc_nulls_last()
    sources = corpus.sources.select("stream.source", F.lit(1).alias("one"))
    weight = F.lit([float(weight) for weight in weights])[
        F.col("offset") % len(weights)
    ]
    return with_offsets(sources, "one", [], [source_order]).select(
        "source", weight.alias("weight")
    )


def mix_sources(
    corpus: MeasuredCorpus,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mix:
    """Sample `budget` times the corpus's word count, allocated across sources by `weights`.

    `weights` has `source` and `weight` columns. Weights for the same source are summed, and sources
    without a positive weight are not sampled. Each target is capped at `max_epochs` times its
    source's size, and the excess is redistributed to the other sources. Each source contributes its
    target rounded to the nearest word, sampled without replacement until the source is exhausted.
    Only a source's last block and last draw can be partial.
    """
    if min(block_words, shard_blocks) < 1 or min(budget, max_epochs) < 0:
        raise ValueError(
            "block and shard sizes must be positive, budget and epochs not negative"
        )
    targets = _allocate_budget(corpus.sources, weights, budget, max_epochs)
    quotas = materialize(_count_draws(targets, block_words), "quotas")
    counts = materialize(draw_shard_counts(quotas, shard_blocks, seed), "shard-counts")
    slots = _fill_slots(counts, quotas, block_words, seed)
    doc_slots = _pack_blocks(corpus.sizes, block_words, seed).join(
        slots, ["stream", "block"]
    )

    block_start = F.col("block") * block_words
    start = F.greatest("offset", block_start)
    end = F.least(F.col("offset") + F.col("size"), block_start + F.col("slot_words"))
    pieces = doc_slots.filter(end > start).select(
        "shard",
        "slot_order",
        (start - block_start).alias("block_offset"),
        "epoch",
        "key",
        "size",
        (start - F.col("offset")).cast("int").alias("first_word"),
        (end - start).cast("int").alias("n_words"),
    )
    return Mix(corpus, quotas.select("stream", "source_size", "target"), pieces)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of [0, `size`), seeded by `key`.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012): each round pairs up the
    indexes and conditionally swaps each pair. It works for any size and needs no lookup table.
    """

    def swap_or_not(pos: Column, round_num: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_num), size) - pos, size)
        return F.when(
            F.xxhash64(key, round_num, F.greatest(pos, partner)) < 0, partner
        ).otherwise(pos)

    rounds = F.sequence(F.lit(1), F.lit(_PERMUTATION_ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)


def draw_shard_counts(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample the number of `slots` per `stream` and `shard`, given each stream's total `draws`.

    The counts are multinomial, conditioned on each source's total: every draw gets a global index,
    which is permuted to select its slot. Without conditioning, small sources would miss their
    targets.
    """
    active_sources = quotas.filter(F.col("draws") > 0).select("stream", "draws")
    total_draws = active_sources.agg(F.sum("draws")).first()[0] or 1
    active_sources = active_sources.withColumn(
        "bucket", F.pmod(F.xxhash64("stream"), F.lit(_PACKING_BUCKETS))
    )
    last_index = F.col("offset") + F.col("draws") - 1
    chunks = with_offsets_by_bucket(active_sources, "draws", [], ["stream"]).withColumn(
        "first", F.explode(F.sequence("offset", last_index, F.lit(_DRAWS_PER_CHUNK)))
    )
    draw_index = F.explode(
        F.sequence("first", F.least(F.col("first") + _DRAWS_PER_CHUNK - 1, last_index))
    )
    slot = permute_index(F.col("ticket"), F.lit(total_draws), F.lit(seed))
    return (
        repartition_for_parallelism(chunks, ["first"])
        .select("stream", draw_index.alias("ticket"))
        .select("stream", _int_div(slot, shard_blocks).alias("shard"))
        .groupBy("stream", "shard")
        .agg(F.count("*").alias("slots"))
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _allocate_budget(
    sources: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget across sources by water-filling.

    Increases the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    source_weights = weights.filter(F.col("weight") > 0).groupBy(
        F.struct("source").alias("stream")
    )
    source_weights = source_weights.agg(
        F.sum(F.nanvl(F.col("weight").cast("double"), F.lit(0.0))).alias("weight")
    )
    weighted = materialize(
        sources.join(source_weights, "stream", "left").fillna(0, ["weight"]), "weights"
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        remaining = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = weighted.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return weighted.withColumn("target", F.least(weight * scale, cap))
        scale = next_scale


def _count_draws(targets: DataFrame, block_words: int) -> DataFrame:
    def count_blocks(n_words: Column) -> Column:
        return _int_div(n_words + block_words - 1, block_words)

    target_words = F.col("words")
    size = F.greatest("source_size", F.lit(1))
    draws = _int_div(target_words, size) * count_blocks(size) + count_blocks(
        target_words % size
    )
    return targets.withColumn("words", F.round("target").cast("long")).withColumns(
        {"blocks": count_blocks(size), "draws": draws}
    )


def _fill_slots(
    counts: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Map each slot to a source block.

    A partial final block is excluded from the permutation, so each draw's word count is known.
    """
    counts = counts.join(quotas, "stream").withColumn(
        "bucket", _int_div(F.col("shard"), _DRAWS_PER_CHUNK)
    )
    draws = with_offsets_by_bucket(counts, "slots", ["stream"], ["shard"]).withColumn(
        "draw", F.explode(F.sequence("offset", F.col("offset") + F.col("slots") - 1))
    )
    epoch = _int_div(F.col("draw"), F.col("blocks"))
    epoch_pos = F.col("draw") % F.col("blocks")
    full_blocks = _int_div(F.col("source_size"), block_words)
    permuted_pos = permute_index(
        epoch_pos, full_blocks, F.xxhash64(F.lit(seed), "stream", epoch)
    )
    remaining_words = (
        F.col("words") - epoch * F.col("source_size") - epoch_pos * block_words
    )
    return draws.select(
        "shard",
        F.xxhash64(F.lit(seed), "draw", "stream").alias("slot_order"),
        "stream",
        epoch.alias("epoch"),
        F.when(epoch_pos < full_blocks, permuted_pos)
        .otherwise(epoch_pos)
        .alias("block"),
        F.least(remaining_words, F.lit(block_words)).alias("slot_words"),
    )


def _pack_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return one row per document and `block` it overlaps, with its word `offset` in its source."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(_PACKING_BUCKETS))
    bucketed = sizes.filter(F.col("size") > 0).withColumn("bucket", bucket)
    first_word = F.col("offset")
    last_word = F.col("offset") + F.col("size") - 1
    blocks = F.sequence(
        _int_div(first_word, block_words), _int_div(last_word, block_words)
    )
    doc_offsets = with_offsets_by_bucket(bucketed, "size", ["stream"], ["key"])
    return doc_offsets.withColumn("block", F.explode(blocks))
