"""Build the pay calendar date dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, sequence, to_date

from fieldcost.functions.columns import null_to_zero
from fieldcost.functions.pay_periods import pay_month, pay_period_end, pay_period_start
from fieldcost.scale.staging import stage


def build_pay_calendar(visits: DataFrame) -> DataFrame:
    """Return every date from the first to the last travel date, with its pay period and visit count."""
    daily_counts = stage(
        visits.groupBy(to_date("job_travel").alias("calendar_date")).count()
    )
    date_range = daily_counts.agg(
        sequence(F.min("calendar_date"), F.max("calendar_date")).alias("dates")
    )
    return (
        date_range.select(explode("dates").alias("calendar_date"))
        .join(daily_counts, "calendar_date", "left")
        .select(
            "calendar_date",
            pay_month("calendar_date").alias("pay_month"),
            pay_period_start("calendar_date").alias("period_start"),
            pay_period_end("calendar_date").alias("period_end"),
            null_to_zero("count").alias("visits"),
        )
    )
