"""Parse and clean raw visit rows into typed visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, greatest, to_date

from fieldcost.functions.columns import null_to_false
from fieldcost.functions.money import parse_money
from fieldcost.functions.text import matches_label, strip_to_null
from fieldcost.functions.times import parse_time
from fieldcost.scale.codegen import with_columns_no_pushdown

VISIT_TEXT_COLUMNS = (
    "job_number",
    "quote_number",
    "customer_order_number",
    "job_type",
    "status",
    "job_category",
    "customer_name",
    "site_name",
    "engineer",
)
VISIT_TIME_COLUMNS = ("job_travel", "time_on_site", "time_off_site", "home_time")
VISIT_AMOUNT_COLUMNS = ("material_cost", "material_sell", "total_sell", "job_ref_1")
UNUSED_COLUMNS = (
    "job_ref_2",
    "expense_cost",
    "expense_sell",
    "reference_number",
    "quoted_number",
    "completed_date",
    "total_cost_per_job",
)


def clean_visits(raw_visits: DataFrame) -> DataFrame:
    """Parse visits and filter out cancelled and future ones. Duplicate rows are kept."""
    return parse_visits(raw_visits).filter(~is_cancelled() & ~is_future())


def parse_visits(raw_visits: DataFrame) -> DataFrame:
    """Parse timestamps and amounts, trim the engineer's name and drop unused columns.

    Unparseable values become null. A missing travel start time defaults to the arrival time.
    """
    parsed_times = {name: parse_time(name) for name in VISIT_TIME_COLUMNS}
    return with_columns_no_pushdown(
        raw_visits.drop(*UNUSED_COLUMNS), parsed_times
    ).withColumns(
        {
            "engineer": strip_to_null("engineer"),
            "job_travel": coalesce("job_travel", "time_on_site"),
            **{name: parse_money(name) for name in VISIT_AMOUNT_COLUMNS},
        }
    )


def export_grouping_keys(visits: DataFrame, *keys: str) -> list[str]:
    """Return `keys` plus `batch_id`, if present. Without it, all visits count as one export."""
    return [*keys, "batch_id"] if "batch_id" in visits.columns else list(keys)


def is_cancelled() -> Column:
    """Check whether the row's status is cancelled. A null status counts as not cancelled."""
    return matches_label("status", "CANCELLED")


def is_future() -> Column:
    """Check whether a parsed row has a timestamp dated after the day its file was received."""
    return null_to_false(visit_end_day() > to_date("received_at"))


def visit_end_day() -> Column:
    """Return the date of a parsed row's latest visit timestamp."""
    return to_date(greatest(*VISIT_TIME_COLUMNS))
