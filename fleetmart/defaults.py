"""Default dates for queries. Jobs never read the system clock, so every run is reproducible."""

from datetime import date, datetime

# The first day of the reporting period.
FIRST_DAY = date(2024, 1, 8)

# The report run date. This day is still incomplete, so daily reports exclude it.
AS_OF = date(2024, 2, 15)

# Timestamp of the first run for queries that load a table in two runs.
EARLIER_RUN = datetime(2024, 2, 1, 18)

# Models are trained on orders before this date and score the remaining orders.
TRAINING_END = date(2024, 2, 5)

# Clients with no orders since this timestamp are erased.
ERASURE_CUT_OFF = datetime(2024, 1, 22)
