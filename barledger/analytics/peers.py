"""Pairwise correlation and cosine similarity of tickers' daily moves."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger.operators.bars import ticker_series
from barledger.operators.series import (
    to_day_matrix,
    flatten_array_column,
    split_batches,
)
from barledger.operators.tiles import Tile, compare_in_tiles
from barledger.scratch import materialize

_PAIR_SCHEMA = "ticker_a string, ticker_b string"
# Below this fraction of the sum of squares, a one-pass variance suffers catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-5
_BUCKET_SIZE = 256
# With fewer bits, the bands together would compare more than half of all pairs.
_MIN_BITS_PER_BAND = 5
_SERIES_PER_MATRIX = 1024


def peer_correlations(
    bars: DataFrame, tickers: DataFrame, min_days: int = 60, block_size: int = 512
) -> DataFrame:
    """Correlate the daily moves of each pair of tickers in an industry over their shared days."""
    series = ticker_series(bars, "move").where(F.array_size("days") >= min_days)
    industries = tickers.select("ticker", "industry").dropna()
    peers = materialize(series.join(industries, "ticker"), "peers")
    schema = f"{_PAIR_SCHEMA}, industry string, shared_days bigint, correlation double"
    correlate = partial(_correlate_tile, min_days=min_days)
    return compare_in_tiles(
        peers, ["industry"], "ticker", correlate, schema, block_size
    )


def similar_tickers(
    bars: DataFrame, min_cosine: float = 0.9, min_bars: int = 60, recall: float = 0.99
) -> DataFrame:
    """Find ticker pairs across the market whose daily moves have cosine similarity >= `min_cosine`.

    Uses random-hyperplane locality-sensitive hashing (Charikar, 2002), comparing tickers only
    within a bucket. Returned similarities are exact. A pair at the threshold is found with
    probability `recall`, and more similar pairs with higher probability.
    """
    has_moves = F.exists("values", lambda move: move != 0)
    series = ticker_series(bars, "move").where(
        (F.array_size("days") >= min_bars) & has_moves
    )
    materialized = materialize(series, "series")
    bits, bands = _choose_lsh_params(materialized.count(), min_cosine, recall)
    signatures = materialized.mapInArrow(
        partial(_hash_batches, bits=bits, bands=bands),
        "ticker string, days array<int>, values array<double>, buckets array<bigint>",
    )
    signatures = materialize(signatures, "signatures")
    bucket_members = signatures.select(
        "*", F.posexplode("buckets").alias("band", "bucket")
    )
    compare = partial(_find_similar_pairs, min_cosine=min_cosine)
    schema = f"{_PAIR_SCHEMA}, similarity double"
    return compare_in_tiles(
        bucket_members, ["band", "bucket"], "ticker", compare, schema
    )


def _correlate_tile(tile: Tile, min_days: int) -> pa.Table:
    moves = to_day_matrix(tile.members, fill=np.nan)
    present = np.isfinite(moves).astype(float)
    centred = np.nan_to_num(moves - np.nanmean(moves, axis=1, keepdims=True))
    x, y, has_x, has_y = (
        m[side] for m in (centred, present) for side in (tile.left, tile.right)
    )
    shared_days = has_x @ has_y.T
    pairs = tile.pairs(shared_days >= min_days)

    n_days = shared_days[pairs]
    sum_x = (x @ has_y.T)[pairs]
    sum_y = (has_x @ y.T)[pairs]
    sum_sq_x = (x**2 @ has_y.T)[pairs]
    sum_sq_y = (has_x @ (y**2).T)[pairs]
    sq_dev_x = sum_sq_x - sum_x**2 / n_days
    sq_dev_y = sum_sq_y - sum_y**2 / n_days
    is_unstable = (sq_dev_x <= _CANCELLATION_THRESHOLD * sum_sq_x) | (
        sq_dev_y <= _CANCELLATION_THRESHOLD * sum_sq_y
    )
    denominator = np.sqrt(np.where(is_unstable, 1, sq_dev_x * sq_dev_y))
    correlation = ((x @ y.T)[pairs] - sum_x * sum_y / n_days) / denominator
    for pair_idx in np.flatnonzero(is_unstable):
        left_idx = tile.left[pairs[0][pair_idx]]
        right_idx = tile.right[pairs[1][pair_idx]]
        correlation[pair_idx] = _stable_correlation(moves[[left_idx, right_idx]])

    columns = [
        *tile.names("ticker", *pairs),
        pa.repeat(tile.members["industry"][0], len(n_days)),
        n_days.astype(np.int64),
        pa.array(np.clip(correlation, -1, 1), from_pandas=True),
    ]
    return pa.table(
        columns, ["ticker_a", "ticker_b", "industry", "shared_days", "correlation"]
    )


def _stable_correlation(series_pair: np.ndarray) -> float:
    overlap = series_pair[:, np.isfinite(series_pair).all(axis=0)]
    return np.corrcoef(overlap)[0, 1] if np.ptp(overlap, axis=1).all() else np.nan


def _choose_lsh_params(
    ticker_count: int, min_cosine: float, recall: float
) -> tuple[int, int]:
    """Choose the bits per band to keep buckets small, and the number of bands to reach `recall`."""
    bits = max(
        _MIN_BITS_PER_BAND, math.ceil(math.log2(max(ticker_count, 1) / _BUCKET_SIZE))
    )
    collision_prob = (1 - math.acos(min(min_cosine, 0.999)) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))


def _hash_batches(
    batches: Iterator[pa.RecordBatch], bits: int, bands: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SERIES_PER_MATRIX):
        calendar = np.unique(flatten_array_column(batch, "days")[0])
        # Seed by day so that every task generates the same hyperplanes without a broadcast.
        seeds = calendar.astype(np.uint32)
        planes = [
            np.random.default_rng(seed).normal(size=bits * bands) for seed in seeds
        ]
        signs = (to_day_matrix(batch, calendar) @ np.array(planes) > 0).reshape(
            -1, bands, bits
        )
        yield batch.append_column(
            "buckets", pa.array(list(signs @ 2 ** np.arange(bits)))
        )


def _find_similar_pairs(tile: Tile, min_cosine: float) -> pa.Table:
    moves = to_day_matrix(tile.members)
    unit_vectors = moves / np.linalg.norm(moves, axis=1, keepdims=True)
    cosines = unit_vectors[tile.left] @ unit_vectors[tile.right].T
    rows, columns = tile.pairs(cosines >= min_cosine)

    # A pair may collide in several bands; deduplicate by emitting it only from the first.
    buckets = flatten_array_column(tile.members, "buckets")[0].reshape(len(moves), -1)
    is_first_match = np.ones(len(rows), dtype=bool)
    for band in range(tile.members["band"][0].as_py()):
        is_first_match &= (
            buckets[tile.left[rows], band] != buckets[tile.right[columns], band]
        )
    rows = rows[is_first_match]
    columns = columns[is_first_match]
    output_columns = [
        *tile.names("ticker", rows, columns),
        np.minimum(cosines[rows, columns], 1),
    ]
    return pa.table(output_columns, ["ticker_a", "ticker_b", "similarity"])
