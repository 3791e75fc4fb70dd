"""Default reporting dates for the queries."""

from datetime import date

from clickledger.rules import Period

AS_OF = date(2025, 5, 12)
PREVIOUS_RUN = date(2025, 5, 5)
LAST_QUARTER = Period(date(2025, 1, 1), date(2025, 3, 31))
QUARTER_BEFORE_LAST = Period(date(2024, 10, 1), date(2024, 12, 31))

# Train/test split: models are trained on data before this date and evaluated on the rest.
TEST_START_DATE = date(2025, 3, 1)
