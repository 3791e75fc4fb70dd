"""Tests for the date range logic that determines which rows a run reads."""

from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from clickledger.rules import Period

days = st.dates(date(2000, 1, 1), date(2100, 1, 1))
no_deadline = settings(deadline=None)


@no_deadline
@given(days, st.integers(0, 50), st.integers(1, 9))
def test_period_split_covers_each_day_exactly_once(start_date, offset_days, num_splits):
    period = Period(start_date, start_date + timedelta(offset_days))
    subperiods = period.split(num_splits)
    assert len(subperiods) == min(num_splits, offset_days + 1)
    assert [
        day for subperiod in subperiods for day in subperiod.days()
    ] == period.days()
