"""Default dates for the named queries. Jobs default to today."""

PROCESS_DATE = "2023-07-28"
BACKFILL_RANGE = ("2023-07-07", "2023-07-09")
# Train/test cutoff: models are trained on bars before this date and evaluated on the rest.
TRAINING_END = "2023-05-01"
