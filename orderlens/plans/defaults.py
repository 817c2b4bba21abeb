"""Default parameters used by the runnable queries in :mod:`orderlens.plans.runs`.

Clocks are always parameters in the library; these are the values the
packaged runners use when a caller gives none. They sit just after the last
extract of the sample data so that every query has work to do.
"""

# Load time used by extract and load jobs.
NOW = "2026-01-02 00:00:00"
# Cut between a stored history and the versions after it.
AS_OF = "2025-01-01 00:00:00"
# Moment for the point-in-time open-orders report.
REPORT_AS_OF = "2025-07-01 00:00:00"
# Day against which delivery dates are judged overdue.
AS_OF_DATE = "2026-01-01"
# Inclusive day range of the open-orders history.
FIRST_DAY = "2025-01-01"
LAST_DAY = "2025-12-31"
# Default status slice for the per-status reports.
STATUS = "PENDING"
# Sampling for the audit sample.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 7
# Last day of history used by the demand forecast.
FORECAST_AS_OF = "2025-12-31"
# Moment at which the completion model is trained and applied.
MODEL_AS_OF = "2026-01-01 00:00:00"
# Parts of a log that is stored by key.
LOG_PARTS = 16
