"""Column expressions for the pay calendar.

Pay weeks run from Tuesday to Monday. A pay month ends on the last Monday that is at least two
days before month end, so a week is paid in the month containing the Wednesday after it ends.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_sub,
    last_day,
    next_day,
    to_date,
)

from fieldcost.functions.columns import ColumnOrName
from fieldcost.functions.times import month_label


def pay_month(timestamp: ColumnOrName) -> Column:
    """Return the 'YYYY-MM' label of the pay period containing the date."""
    return month_label(_wednesday_after_week(timestamp))


def pay_period_start(timestamp: ColumnOrName) -> Column:
    """Return the first day (a Tuesday) of the pay period containing the date."""
    return date_add(
        _last_pay_period_end(add_months(_wednesday_after_week(timestamp), -1)), 1
    )


def pay_period_end(timestamp: ColumnOrName) -> Column:
    """Return the last day (a Monday) of the pay period containing the date."""
    return _last_pay_period_end(_wednesday_after_week(timestamp))


def _wednesday_after_week(timestamp: ColumnOrName) -> Column:
    week_end = next_day(date_sub(to_date(timestamp), 1), "Monday")
    return date_add(week_end, 2)


def _last_pay_period_end(day_in_month: Column) -> Column:
    last_wednesday = next_day(date_sub(last_day(day_in_month), 7), "Wednesday")
    return date_sub(last_wednesday, 2)
