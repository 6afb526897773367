"""Quote conversion, from the originating visit to the resulting work."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    datediff,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from fieldcost.functions.columns import nulls_last
from fieldcost.functions.money import sum_money


def compute_quote_conversion(visits: DataFrame, as_of_date: date | None) -> DataFrame:
    """Return each quote's originating visit, `outcome`, `days_waited`, revenue and profit.

    `visits` are company-wide costed visits with a `quote_number`. Placeholders with no digit, such
    as 'TBC', are ignored. A quote's work is its QUOTED visits, and its origin is the earliest of
    its other visits, with leads ranked before assistants. The outcome is 'direct' if there is no
    origin, 'open' if there is no work, and 'won' otherwise. For open quotes, `days_waited` is
    measured up to `as_of_date`.
    """
    is_work = col("job_type") == "QUOTED"
    first_visit = col("first")
    sort_key = struct(is_work, "assisting", *nulls_last("time_on_site"), "row_id")
    visit = struct(
        is_work.alias("is_work"),
        "customer_name",
        "job_number",
        "engineer",
        "time_on_site",
    )
    quotes = (
        visits.filter(col("job_type").isNotNull() & col("quote_number").rlike("[0-9]"))
        .groupBy("quote_number")
        .agg(
            min_by(visit, sort_key).alias("first"),
            bool_or(is_work).alias("has_work"),
            F.min(when(is_work, col("time_on_site"))).alias("started_at"),
            sum_money(when(is_work, col("revenue"))).alias("revenue"),
            sum_money(when(is_work, col("profit_per_job"))).alias("profit"),
        )
    )
    origin = when(~first_visit.is_work, first_visit)
    has_work = col("has_work")
    wait_end_date = when(has_work, to_date("started_at")).otherwise(
        lit(as_of_date).cast("date")
    )
    return quotes.select(
        "quote_number",
        first_visit.customer_name.alias("customer_name"),
        origin.job_number.alias("origin_job"),
        origin.engineer.alias("raised_by"),
        origin.time_on_site.alias("raised_at"),
        "started_at",
        when(first_visit.is_work, "direct")
        .when(has_work, "won")
        .otherwise("open")
        .alias("outcome"),
        datediff(wait_end_date, to_date(origin.time_on_site)).alias("days_waited"),
        "revenue",
        "profit",
    )
