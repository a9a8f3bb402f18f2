"""Default accounting periods and load dates for the queries."""

from datetime import date

from tallybook.functions.months import Month

LAST_STORED_MONTH = Month(2025, 6)
NEW_MONTH = Month(2025, 7)
FORECAST_MONTH = Month(2025, 1)
AS_OF = LAST_STORED_MONTH.last_day

FIRST_LOAD_DATE = date(2025, 7, 11)
UNDONE_LOAD_DATE = date(2025, 7, 22)
MONTHLY_LOAD_DATE = date(2025, 8, 26)
CATCH_UP_DATE = date(2025, 11, 3)

CHART_YEARS = (2019, 2020, 2021, 2024, 2025)
