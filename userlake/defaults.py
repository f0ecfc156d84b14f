"""Fixed dates and random seed that make the predefined queries reproducible."""

from datetime import UTC, date, datetime

SEED = 42

# Reference date for tenure. Sign-ups after this date are considered future-dated.
AS_OF = date(2025, 1, 1)

# Records fetched before this timestamp form the old silver snapshot; the rest form the new one.
SNAPSHOT_CUTOFF = datetime(2024, 10, 1, tzinfo=UTC)

# The salary model is trained on records fetched before this timestamp and evaluated on the rest.
TRAINING_CUTOFF = datetime(2024, 12, 1, tzinfo=UTC)

# The first day of the sign-up forecast.
FORECAST_START = date(2024, 12, 4)
