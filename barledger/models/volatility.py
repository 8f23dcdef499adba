"""Per-ticker GARCH(1,1) models with variance targeting (long-run variance = observed variance)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger.operators.bars import ticker_series
from barledger.operators.partitioning import repartition_for_parallelism

# Alpha and beta are searched in steps of 1 / _GRID_STEPS, subject to alpha + beta < 1.
_GRID_STEPS = 50
_FITTED_COLUMNS = ("long_run_variance", "alpha", "beta", "next_volatility")
_SCHEMA = ", ".join(
    ["ticker string", "bars bigint", *(f"{name} double" for name in _FITTED_COLUMNS)]
)


def fit_volatility_models(bars: DataFrame, min_bars: int = 100) -> DataFrame:
    """Fit each ticker's model by Gaussian maximum likelihood and forecast next-day volatility."""
    has_nonzero_return = F.exists("values", lambda x: x != 0)
    series = ticker_series(repartition_for_parallelism(bars, ["ticker"]), "move")
    eligible_df = series.filter(
        (F.array_size("values") >= min_bars) & has_nonzero_return
    )
    return eligible_df.select("ticker", "values").mapInArrow(_fit_batches, _SCHEMA)


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fits = np.array(
            [_fit_garch(returns.values.to_numpy()) for returns in batch["values"]]
        )
        counts = batch["values"].value_lengths().cast(pa.int64())
        columns = [batch["ticker"], counts, *fits.reshape(-1, len(_FITTED_COLUMNS)).T]
        yield pa.record_batch(columns, ["ticker", "bars", *_FITTED_COLUMNS])


def _fit_garch(returns: np.ndarray) -> tuple[float, float, float, float]:
    """Fit GARCH(1,1) by exhaustive grid search, since the likelihood may have several local maxima.

    Normalized by the long-run variance, the variance of day t is 1 + alpha * excess[t], where
    excess[t] depends only on beta. The recursion runs once per beta and is reused for all alphas.
    """
    long_run_variance = np.mean(returns**2)
    squares = returns**2 / long_run_variance
    grid = np.arange(_GRID_STEPS) / _GRID_STEPS
    excess = np.zeros((len(returns) + 1, _GRID_STEPS))
    for day, innovation in enumerate(squares - 1):
        excess[day + 1] = innovation + grid * excess[day]

    losses = np.full((_GRID_STEPS, _GRID_STEPS), np.inf)
    for beta, excess_series in enumerate(excess[:-1].T.copy()):
        variances = 1 + np.outer(grid[: _GRID_STEPS - beta], excess_series)
        losses[beta, : _GRID_STEPS - beta] = (
            np.log(variances) + squares / variances
        ).sum(axis=1)
    beta, alpha = np.unravel_index(losses.argmin(), losses.shape)
    next_variance = long_run_variance * (1 + grid[alpha] * excess[-1, beta])
    return long_run_variance, grid[alpha], grid[beta], np.sqrt(next_variance)
