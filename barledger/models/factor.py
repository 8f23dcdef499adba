"""Leading common factor of daily returns across all tickers.

For the days-by-tickers return matrix A, the daily factor scores are the leading eigenvector of the
Gram matrix A @ A.T, whose size depends only on the number of days. The ticker dimension grows with
the data and stays distributed: only vectors with one entry per day are collected or sent to tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger.operators.bars import ticker_series
from barledger.operators.series import to_day_matrix, split_batches
from barledger.scratch import materialize

_TOLERANCE = 1e-12
_MAX_ITERATIONS = 500
# Basis vectors added per iteration, and Ritz vectors retained at each restart.
_BLOCK, _KEPT = 64, 256
_SERIES_PER_MATRIX = 256


def leading_move_factor(bars: DataFrame) -> DataFrame:
    """Return each ticker's `loading` on the leading factor and the factor's `explained_share`."""
    series = materialize(ticker_series(bars, "move"), "series")
    points = series.select("ticker", F.inline(F.arrays_zip("days", "values")))
    daily_totals = (
        points.groupBy("days")
        .agg(F.sum("values"), F.sum(F.col("values") ** 2))
        .collect()
    )
    calendar, return_sums, square_sums = (
        np.array(sorted(daily_totals), float).reshape(-1, 3).T
    )
    if not square_sums.any():
        null_col = F.lit(None).cast("double")
        return series.select(
            "ticker", null_col.alias("loading"), null_col.alias("explained_share")
        )

    eigenvalue, scores = _leading_eigenpair(series, calendar)
    weights = scores / np.sqrt(eigenvalue) * (1 if scores @ return_sums >= 0 else -1)
    daily_weights = bars.sparkSession.createDataFrame(
        pa.table({"days": calendar.astype(np.int32), "weight": weights})
    )
    return (
        points.join(daily_weights, "days")
        .groupBy("ticker")
        .agg(F.sum(F.col("values") * F.col("weight")).alias("loading"))
        .withColumn("explained_share", F.lit(float(eigenvalue / square_sums.sum())))
    )


def _leading_eigenpair(
    series: DataFrame, calendar: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the leading eigenpair using block Lanczos with thick restarts.

    Each iteration extends the basis with the residuals of the leading Ritz vectors.
    """
    basis = gram_product = np.zeros((len(calendar), 0))
    residuals = np.random.default_rng(0).normal(size=(len(calendar), _BLOCK))
    for _ in range(_MAX_ITERATIONS):
        block = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        gram_product = np.hstack(
            [gram_product, _multiply_by_gram_matrix(series, calendar, block)]
        )
        eigvals, eigvecs = np.linalg.eigh(basis.T @ gram_product)
        eigvals = eigvals[::-1][:_KEPT]
        eigvecs = eigvecs[:, ::-1][:, :_KEPT]
        basis = basis @ eigvecs
        gram_product = gram_product @ eigvecs
        residuals = (gram_product - basis * eigvals)[:, :_BLOCK]
        if np.linalg.norm(residuals[:, 0]) <= _TOLERANCE * eigvals[0]:
            return eigvals[0], basis[:, 0]
    raise ArithmeticError(f"no factor stood out after {_MAX_ITERATIONS} passes")


def _multiply_by_gram_matrix(
    series: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute A @ A.T @ basis by summing the partial products from each partition of tickers."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(basis.shape)
        for batch in split_batches(batches, _SERIES_PER_MATRIX):
            returns = to_day_matrix(batch, calendar)
            product += returns.T @ (returns @ basis)
        yield pa.record_batch(
            {"entry": np.arange(product.size), "value": product.ravel()}
        )

    entries = (
        series.select("days", "values")
        .mapInArrow(multiply_partition, "entry bigint, value double")
        .groupBy("entry")
        .agg(F.sum("value").alias("value"))
    )
    return entries.toArrow().sort_by("entry")["value"].to_numpy().reshape(basis.shape)
