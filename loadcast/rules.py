"""The supplier's business constants, shared by ingest, the forecast and the reports."""

from datetime import date, datetime

from loadcast.functions.months import MonthRange

# Used when the caller passes no run time. Jobs never read the system clock.
DEFAULT_RUN_TIME = datetime(2016, 6, 27, 18, 30)

# Default range of months that can be forecast.
FORECAST_CALENDAR = MonthRange.parse("2012-07:2020-12")

# Sentinel values in the feed and the stored tables.
OPEN_ENDED = datetime(2050, 1, 1)
NEVER_DATE = datetime(2099, 12, 31)
UNRESOLVED_CAMPAIGN = -1
RENEWAL_CAMPAIGN = "FPAI-V"
NO_TOWN = "None"
VARIABLE_PRODUCT_TYPE = 5
CURVE_TAIL = -1

# Horizons in calendar months, and the month length used to calculate contract terms.
RENEWAL_HORIZON_MONTHS = 6
CURVE_MONTHS = 6
SNAPSHOT_RETENTION_MONTHS = 3
DAYS_PER_MONTH = 30.5

# Constant values for summary and forecast rows.
ACCOUNT_NAME = "Residential"
SUMMARY_VALID_FROM = date(2012, 7, 1)
FORECAST_VALID_FROM = date(2012, 6, 30)
LOAD_FACTOR_SHARE = 0.70
TIMESTAMP_FORMAT = "%Y%m%d%H%M%S"
