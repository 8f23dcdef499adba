"""Helpers for converting `ticker_series` batches to NumPy arrays on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

Batch = pa.Table | pa.RecordBatch


def flatten_array_column(batch: Batch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Return an array column's flattened values and the length of each row's array."""
    arrays = batch.column(column)
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return arrays.flatten().to_numpy(), arrays.value_lengths().to_numpy()


def to_day_matrix(
    batch: Batch, calendar: np.ndarray | None = None, fill: float = 0.0
) -> np.ndarray:
    """Build a series-by-day matrix over `calendar`, which defaults to the days in the batch."""
    days, lengths = flatten_array_column(batch, "days")
    if calendar is None:
        calendar = np.unique(days)
    matrix = np.full((len(lengths), len(calendar)), fill)
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    matrix[row_indices, np.searchsorted(calendar, days)] = flatten_array_column(
        batch, "values"
    )[0]
    return matrix


def split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch into batches of at most `max_rows` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)
