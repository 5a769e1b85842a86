"""Default dates for job parameters.

Job results never depend on the system clock, so every run is reproducible. These defaults
describe the reporting period that ends on 5 March 2024; scheduled runs override them.
"""

from datetime import date, datetime

LAST_HISTORY_DAY = date(2024, 3, 5)
FRESHNESS_DAY = date(2024, 3, 6)
RUN_TIME = datetime(2024, 3, 9)
FIRST_INCREMENTAL_LOAD = datetime(2024, 3, 1)
HOLDOUT_START_DAY = date(2024, 2, 21)
FORECAST_START_DAY = date(2024, 2, 28)
