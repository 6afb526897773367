"""Worker reference data: rosters, roles, promotions and pay rate history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    first,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from fieldcost.functions.columns import (
    ColumnOrName,
    as_column,
    null_to_false,
    null_to_zero,
)
from fieldcost.functions.text import strip
from fieldcost.functions.times import is_weekend
from fieldcost.scale.joins import last_per_key, lookup_join
from fieldcost.scale.skew import is_small_input
from fieldcost.sources.schemas import ROSTER_FLAGS

_RATE_COLUMNS = ("weekday_rate", "weekend_rate")
_WORKER_ATTRIBUTE_COLUMNS = (*ROSTER_FLAGS, "promoted_on", "base_role")


def load_roster(workers: DataFrame) -> DataFrame:
    """Deduplicate workers by trimmed name and derive `base_role` from their overlapping flags.

    Duplicates are counted in `entries` and merged by OR-ing the flags and taking the highest
    rates and the earliest promotion date.
    """
    roster = (
        _clean_worker_names(workers)
        .groupBy("worker")
        .agg(
            *[F.max(_finite_or_null(rate)).alias(rate) for rate in _RATE_COLUMNS],
            F.min("promoted_on").alias("promoted_on"),
            *[bool_or(flag).alias(flag) for flag in ROSTER_FLAGS],
            count("*").alias("entries"),
        )
    )
    role = (
        when(col("is_management"), "Office")
        .when(col("is_subcontractor") | col("is_special_overhead"), "Sub Contractors")
        .when(col("is_assistant") & ~col("is_on_site_pay"), "Assistant")
        .when(col("weekday_rate").isNotNull(), "Engineer")
        .otherwise("Unknown")
    )
    return roster.select(
        "worker",
        *_RATE_COLUMNS,
        "promoted_on",
        *ROSTER_FLAGS,
        role.alias("base_role"),
        "entries",
    )


def find_duplicate_names(roster: DataFrame) -> DataFrame:
    """Return worker names entered more than once, with their entry counts."""
    return roster.filter(col("entries") > 1).select("worker", "entries")


def find_roster_conflicts(roster: DataFrame, rate_changes: DataFrame) -> DataFrame:
    """Return one row per worker and `conflict` that costing silently resolves by precedence."""
    rates = struct(*[_finite_or_null(rate).alias(rate) for rate in _RATE_COLUMNS])
    change_conflicts = (
        _clean_worker_names(rate_changes)
        .groupBy("worker", "effective_on")
        .agg((F.min(rates) != F.max(rates)).alias("disagree"))
        .groupBy("worker")
        .agg(bool_or("disagree").alias("changes_disagree"))
    )
    unpaid_periods = (
        build_rate_periods(roster, rate_changes)
        .filter(least(*_RATE_COLUMNS) <= 0)
        .groupBy("worker")
        .agg(
            F.min("period_no").alias("first_unpaid"),
            F.max("period_no").alias("last_unpaid"),
        )
    )
    is_subcontractor = col("is_subcontractor")
    is_special_overhead = col("is_special_overhead")
    is_paid_hourly = ~(is_subcontractor | is_special_overhead | col("is_management"))
    has_employee_terms = (
        col("is_ten_hour") | col("is_on_site_pay") | col("is_management")
    )
    checks = {
        "entered_twice": col("entries") > 1,
        "no_base_rate": is_paid_hourly & (col("first_unpaid") == 0),
        "change_leaves_no_rate": is_paid_hourly & (col("last_unpaid") > 0),
        "promoted_but_never_assistant": isnotnull("promoted_on") & ~col("is_assistant"),
        "subcontractor_on_employee_terms": is_subcontractor & has_employee_terms,
        "special_and_zero_overhead": is_special_overhead & col("is_zero_overhead"),
        "change_for_unlisted_name": isnull("entries"),
        "changes_disagree": col("changes_disagree"),
    }
    conflicts = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    workers = roster.join(change_conflicts, "worker", "full").join(
        unpaid_periods, "worker", "left"
    )
    return workers.select("worker", explode(conflicts).alias("conflict"))


def build_rate_periods(roster: DataFrame, rate_changes: DataFrame) -> DataFrame:
    """Build each worker's contiguous rate periods, as half-open [`valid_from`, `valid_to`) ranges.

    Period 0 uses the roster rates. For changes on the same date, the last one entered takes
    precedence. A missing weekday rate defaults to 0, and a missing weekend rate to the weekday rate.
    """
    return _build_pay_terms_history(roster, rate_changes).select(
        "worker", "period_no", "valid_from", "valid_to", *_RATE_COLUMNS
    )


def with_worker_attributes(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Add the engineer's roster flags, promotion date and base role to each row."""
    attributes = roster.select(
        col("worker").alias("engineer"), *_WORKER_ATTRIBUTE_COLUMNS
    )
    return _fill_roster_defaults(lookup_join(df, attributes, ["engineer"]))


def with_assisting(visits: DataFrame, roster: DataFrame) -> DataFrame:
    """Add only `assisting`, as of `business_date`, by joining just the roster's assistant rows."""
    assistants = roster.filter("is_assistant").select(
        col("worker").alias("engineer"), "is_assistant", "promoted_on"
    )
    return (
        lookup_join(visits, assistants, ["engineer"])
        .withColumn("assisting", null_to_false(is_assistant_on("business_date")))
        .drop("is_assistant", "promoted_on")
    )


def with_pay_terms(
    shifts: DataFrame, roster: DataFrame, rate_changes: DataFrame
) -> DataFrame:
    """Add the `with_worker_attributes` columns and the `hourly_rate` as of each shift's start date.

    `rate_from` is the effective date of that rate, and `base_rate` is the rate before any
    changes. Undated shifts use the initial weekday rate.
    """
    pay_terms = _build_pay_terms_history(roster, rate_changes)
    if not is_small_input(pay_terms):
        # Hash each partition of the roster to avoid sorting those workers' rows in a sort-merge join.
        pay_terms = pay_terms.hint("shuffle_hash")
    shift_date = to_date("shift_start")
    has_started = col("valid_from").isNull() | (col("valid_from") <= shift_date)
    has_ended = null_to_false(col("valid_to") <= shift_date)
    joined = lookup_join(
        shifts,
        pay_terms.withColumnRenamed("worker", "engineer"),
        ["engineer"],
        where=has_started & ~has_ended,
    ).withColumn("weekend", is_weekend("shift_start"))
    with_rates = joined.withColumns(
        {
            "hourly_rate": _applicable_rate(*_RATE_COLUMNS),
            "base_rate": _applicable_rate("_base_weekday", "_base_weekend"),
            "rate_from": col("valid_from"),
        }
    ).drop(
        "period_no",
        "valid_from",
        "valid_to",
        *_RATE_COLUMNS,
        "_base_weekday",
        "_base_weekend",
    )
    return _fill_roster_defaults(with_rates)


def with_roles(df: DataFrame) -> DataFrame:
    """Add `assisting`, `role` and `shift_type` as of `business_date` to rows with worker attributes.

    A promotion date overrides the flags when deriving the displayed role, so `role` and
    `assisting` can disagree.
    """
    is_promoted = col("business_date") >= col("promoted_on")
    role = (
        when(is_promoted, "Engineer")
        .when(~is_promoted, "Assistant")
        .otherwise(col("base_role"))
    )
    return df.withColumns(
        {
            "assisting": is_assistant_on("business_date"),
            "role": role,
            "shift_type": when(col("is_night"), "Night").otherwise("Day"),
        }
    )


def is_assistant_on(as_of_date: ColumnOrName) -> Column:
    """Return whether the worker is an assistant with no known promotion on or before `as_of_date`."""
    return col("is_assistant") & ~null_to_false(
        as_column(as_of_date) >= col("promoted_on")
    )


def _build_pay_terms_history(roster: DataFrame, rate_changes: DataFrame) -> DataFrame:
    """Build the rate periods, including each worker's attributes and initial rates."""
    # Each change also emits a placeholder initial period, which a roster entry overrides if present.
    start_dates = explode(array(lit(None), "effective_on"))
    changes = (
        _clean_worker_names(rate_changes)
        .withColumn("valid_from", start_dates)
        .select(
            "worker",
            "valid_from",
            "change_id",
            *[
                when(isnotnull("valid_from"), _finite_or_null(rate)).alias(rate)
                for rate in _RATE_COLUMNS
            ],
        )
    )
    base_terms = roster.select(
        "worker",
        "entries",
        *_RATE_COLUMNS,
        struct(*_WORKER_ATTRIBUTE_COLUMNS).alias("standing"),
    )
    all_terms = base_terms.unionByName(changes, allowMissingColumns=True)
    weekday_rate = null_to_zero("weekday_rate")
    weekend_rate = coalesce("weekend_rate", weekday_rate)
    # A worker has at most one period per date, so the window partition size is bounded.
    window = Window.partitionBy("worker").orderBy(asc_nulls_first("valid_from"))
    return (
        last_per_key(all_terms, ["worker", "valid_from"], ["entries", "change_id"])
        .select(
            "worker",
            (row_number().over(window) - 1).alias("period_no"),
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
            weekday_rate.alias("weekday_rate"),
            weekend_rate.alias("weekend_rate"),
            first(weekday_rate).over(window).alias("_base_weekday"),
            first(weekend_rate).over(window).alias("_base_weekend"),
            first("standing").over(window).alias("standing"),
        )
        .select("*", "standing.*")
        .drop("standing")
    )


def _applicable_rate(weekday_rate: str, weekend_rate: str) -> Column:
    return null_to_zero(
        when(col("weekend"), col(weekend_rate)).otherwise(col(weekday_rate))
    )


def _fill_roster_defaults(df: DataFrame) -> DataFrame:
    return df.fillna({**dict.fromkeys(ROSTER_FLAGS, False), "base_role": "Unknown"})


def _clean_worker_names(df: DataFrame) -> DataFrame:
    return df.withColumn("worker", strip("worker")).filter(col("worker") != "")


def _finite_or_null(rate: str) -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(rate) < float("inf"), col(rate))
