"""Standard report settings used as job defaults."""

import datetime as dt

# Reporting date of the standard dashboard run; symbols without bars show the
# week up to it.
AS_OF = dt.date(2026, 4, 15)
# Symbol looked up by the single-symbol views (any letter case).
SCAN_SYMBOL = "Qvxt"
PREVIEW_SYMBOL = "qvxt"
# User-picked ranges of the range reports.
SUMMARY_RANGE = ("2024-10-01", "2024-12-31")
INDICATOR_RANGE = ("2024-11-01", "2025-01-31")
FILTER_RANGE = ("2024-10-01", "2024-10-31")
# Moving-average settings of the configurable indicator reports.
SMA_LENGTH = 50
EMA_SPAN = 200
# The dashboard's fixed indicators.
DASHBOARD_WINDOW = 20
# Backfill request window and interval.
FETCH_MONTHS = ("2025-02", "2026-01")
BAR_INTERVAL = "60min"
# Months of the scheduled fetch when it is replayed from landed documents.
REPLAY_MONTHS = ("2024-05", "2025-04")
# First start of an append-mode ingest (UTC).
APPEND_FIRST_START = "2026-03-01 00:00:00"
