"""Build the parts report by cleaning part lines and exploding them to one row per unit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    rpad,
    sequence,
    when,
)

from fieldcost.functions.columns import clip_lower, nulls_last, null_to_zero
from fieldcost.functions.money import parse_money, round_money
from fieldcost.functions.text import strip
from fieldcost.functions.times import parse_time
from fieldcost.operators.layout import PARTS_REPORT
from fieldcost.scale.codegen import with_columns_no_pushdown
from fieldcost.scale.groups import with_running_values
from fieldcost.scale.ordered import sum_before

PART_TEXT_COLUMNS = ("site", "part_number", "part_description", "engineer")
PRICE_COLUMNS = ("part_cost", "part_sell")
PART_LINE_COLUMNS = (
    "row_id",
    "batch_id",
    "job_id",
    "visit_start",
    "visit_end",
    *PART_TEXT_COLUMNS,
    "quantity",
    *PRICE_COLUMNS,
)
PARTS_REPORT_COLUMNS = (
    "batch_id",
    "line_no",
    "row_id",
    "unit_no",
    *[c.name for c in PARTS_REPORT],
)
# Maps raw export column names to their names after parsing.
TYPED_COLUMN_NAMES = {
    "visit_start_date": "visit_start",
    "visit_end_date": "visit_end",
    "unit_cost": "part_cost",
    "unit_sell": "part_sell",
}

_QUANTITY_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
_UNITS_PER_CHUNK = 10_000
_UNITS_PER_TASK = 5_000_000


def clean_part_lines(lines: DataFrame) -> DataFrame:
    """Parse raw part lines, keeping every row. Missing prices default to 0; `job_id` is unchanged."""
    parsed_columns = {
        "visit_start": parse_time("visit_start"),
        "visit_end": parse_time("visit_end"),
        "quantity": _quantity_text(),
    }
    return (
        with_columns_no_pushdown(
            lines.withColumnsRenamed(TYPED_COLUMN_NAMES), parsed_columns
        )
        .withColumns({name: null_to_zero(parse_money(name)) for name in PRICE_COLUMNS})
        .withColumns(
            {
                "quantity": _to_integer_quantity(col("quantity")),
                **{name: round_money(name) for name in PRICE_COLUMNS},
                **{name: strip(name) for name in PART_TEXT_COLUMNS},
            }
        )
    )


def build_parts_report(lines: DataFrame, require_job: bool = False) -> DataFrame:
    """Explode raw part lines to one row per unit, with `line_no` assigned per file in visit order.

    Prices are repeated on every unit. `require_job` keeps only lines booked to a job.
    """
    raw_quantities = _filter_part_lines(lines, require_job).select(
        _quantity_text().alias("text")
    )
    quantities = raw_quantities.select(
        _to_integer_quantity(col("text")).alias("quantity")
    )
    return explode_units(number_part_lines(lines, require_job), measure=quantities)


def number_part_lines(lines: DataFrame, require_job: bool = False) -> DataFrame:
    """Clean raw part lines and assign each the `line_no` of its first unit in its file's report.

    The offset is a running sum of preceding quantities, which avoids sorting the exploded units.
    """
    cleaned = clean_part_lines(_filter_part_lines(lines, require_job))
    order_by = [*nulls_last("visit_start"), "row_id"]
    return with_running_values(
        cleaned, ["batch_id"], order_by, line_no=sum_before("quantity", start=1)
    )


def explode_units(lines: DataFrame, measure: DataFrame | None = None) -> DataFrame:
    """Repeat each numbered line `quantity` times, adding a 1-based `unit_no` and incrementing `line_no`.

    Large quantities are first split into chunks and repartitioned, to avoid task skew and
    oversized arrays. `measure` is an optional, cheaper DataFrame with the same quantities, used
    to compute the sizing statistics.
    """
    quantity = col("quantity").cast("double")
    sizing_df = lines if measure is None else measure
    max_quantity, total_units = sizing_df.agg(
        null_to_zero(F.max(quantity)), F.sum(quantity)
    ).first()

    chunk_starts = sequence(lit(1), "quantity", lit(_UNITS_PER_CHUNK))
    chunks = lines.withColumn("_first_unit", explode(chunk_starts))
    if max_quantity > _UNITS_PER_CHUNK:
        num_partitions = max(
            lines.sparkSession.sparkContext.defaultParallelism,
            total_units // _UNITS_PER_TASK,
        )
        chunks = chunks.repartition(int(num_partitions), "row_id", "_first_unit")
    chunk_end = least(col("_first_unit") + (_UNITS_PER_CHUNK - 1), "quantity")
    return (
        chunks.withColumn("unit_no", explode(sequence("_first_unit", chunk_end)))
        .withColumn("line_no", col("line_no") + col("unit_no") - 1)
        .drop("_first_unit", "quantity")
    )


def _filter_part_lines(lines: DataFrame, require_job: bool) -> DataFrame:
    if require_job:
        return lines.withColumn("job_id", strip("job_id")).filter(col("job_id") != "")
    return lines


def _quantity_text() -> Column:
    """Return the trimmed quantity string if it is a valid decimal number, otherwise null."""
    return regexp_substr(strip("quantity"), lit(_QUANTITY_PATTERN))


def _to_integer_quantity(number: Column) -> Column:
    """Truncate a numeric string to a long, defaulting to 1 if it is null, below 1 or overflows."""
    # A cast would round, so truncate or pad the digit string to the decimal point's position.
    digits = regexp_replace(number, r"[eE].*|\A[+0.]+|\.", "")
    exponent = coalesce(regexp_extract(number, r"[eE](.*)", 1).try_cast("long"), lit(0))
    digits_before_point = length(regexp_extract(number, r"\A\+?0*(\d*)", 1))
    zeros_after_point = length(regexp_extract(number, r"\A\+?0*\.(0*)", 1))
    integer_length = (digits_before_point - zeros_after_point + exponent).try_cast(
        "int"
    )
    # Check the range as a double first, since an extreme exponent would produce a huge string.
    integer_part = when(length(number) == 1, number.try_cast("long")).when(
        number.cast("double").between(1, 1e19),
        rpad(digits, integer_length, lit("0")).try_cast("long"),
    )
    return clip_lower(integer_part, 1)
