"""Parameters for the built-in queries."""

from datetime import date

from hustings.functions.dates import DayRange

# Backfills cover the summer of the campaign.
BACKFILL_DAYS = DayRange(date(2024, 6, 1), date(2024, 9, 29))
SEARCH_TEXT = "Tax plan"
# Weeks from this date onward are held out from training and used to evaluate forecasts.
FORECAST_HOLDOUT_START = date(2024, 12, 1)
