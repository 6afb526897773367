"""Estimate each engineer's pace, controlling for the mix of work they are assigned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, first, lit, log

from fieldcost.functions.columns import null_to_zero
from fieldcost.functions.times import HOUR
from fieldcost.operators.history import WORK_TYPE_COLUMNS, filter_plausible_visits
from fieldcost.scale.joins import lookup_join
from fieldcost.scale.staging import stage

# The solver has converged once the residual has shrunk by this factor.
_CONVERGENCE_TOLERANCE = 1e-9


def estimate_engineer_pace(
    history: DataFrame, penalty: float = 5, most_steps: int = 200
) -> DataFrame:
    """Estimate each engineer's multiplier on visit duration; above 1 is slower than usual.

    Fits a ridge regression of log hours with one effect per engineer and one per work type.
    Engineer effects are eliminated by aggregation, and work type effects are solved by conjugate
    gradient on DataFrames, so both can have any cardinality. Raises `ArithmeticError` instead of
    returning an approximate result if the solver does not converge in `most_steps` iterations.
    """
    cells = _build_centred_cells(history, penalty)
    effects = _solve_work_type_effects(cells, penalty, most_steps)
    scaled_residual = (col("total") - col("visits") * col("effect")) / col(
        "engineer_weight"
    )
    return (
        lookup_join(cells, effects, WORK_TYPE_COLUMNS)
        .groupBy("engineer")
        .agg(F.sum("visits").alias("visits"), exp(F.sum(scaled_residual)).alias("pace"))
    )


def _build_centred_cells(history: DataFrame, penalty: float) -> DataFrame:
    """Aggregate `visits` and the `total` of mean-centred log hours by engineer and work type.

    `engineer_weight` is the engineer's overall visit count plus the ridge penalty.
    """
    cells = stage(
        filter_plausible_visits(history.dropna(subset="engineer"))
        .groupBy("engineer", *WORK_TYPE_COLUMNS)
        .agg(
            count("*").alias("visits"),
            F.sum(log(col("on_site_seconds") / HOUR)).alias("total"),
        )
    )
    weights = cells.groupBy("engineer").agg(
        (F.sum("visits") + penalty).alias("engineer_weight")
    )
    mean = cells.agg(F.sum("total") / F.sum("visits")).scalar()
    centred = col("total") - col("visits") * mean
    return stage(lookup_join(cells, weights, ["engineer"]).withColumn("total", centred))


def _solve_work_type_effects(
    cells: DataFrame, penalty: float, most_steps: int
) -> DataFrame:
    """Solve for each work type's `effect` by preconditioned conjugate gradient.

    The Jacobi (diagonal) preconditioner solves specialists' work types in a single iteration.
    """
    visits = col("visits")
    direction = col("direction")
    residual = col("residual")
    preconditioned = residual / col("diagonal")
    diagonal = F.sum(visits * (1 - visits / col("engineer_weight"))) + penalty
    state = stage(
        _subtract_engineer_effects(cells, "total")
        .groupBy(*WORK_TYPE_COLUMNS)
        .agg(F.sum("total").alias("residual"), diagonal.alias("diagonal"))
        .withColumns({"effect": lit(0.0), "direction": preconditioned})
    )

    def collect_sum(df: DataFrame, term) -> float:
        return df.agg(null_to_zero(F.sum(term))).first()[0]

    error = collect_sum(state, residual * preconditioned)
    iteration = 0
    tolerance = _CONVERGENCE_TOLERANCE**2 * max(error, 1)
    while error > tolerance:
        if (iteration := iteration + 1) > most_steps:
            raise ArithmeticError(
                f"the effects had not settled after {most_steps} steps"
            )
        with_product = stage(_with_matrix_vector_product(cells, state, penalty))
        step_size = error / collect_sum(with_product, direction * col("response"))
        updated = with_product.withColumns(
            {
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * col("response"),
            }
        ).drop("response")
        previous_error = error
        error = collect_sum(updated, residual * preconditioned)
        state = updated.withColumn(
            "direction", preconditioned + error / previous_error * direction
        )
    return state.select(*WORK_TYPE_COLUMNS, "effect")


def _with_matrix_vector_product(
    cells: DataFrame, state: DataFrame, penalty: float
) -> DataFrame:
    """Add `response`, the product of the work type system matrix and the `direction` vector."""
    joined = lookup_join(
        cells, state.select(*WORK_TYPE_COLUMNS, "direction"), WORK_TYPE_COLUMNS
    )
    products = (
        _subtract_engineer_effects(
            joined.withColumn("push", expr("visits * direction")), "push"
        )
        .groupBy(*WORK_TYPE_COLUMNS)
        .agg((F.sum("push") + penalty * first("direction")).alias("response"))
    )
    return lookup_join(state, products, WORK_TYPE_COLUMNS)


def _subtract_engineer_effects(cells: DataFrame, column: str) -> DataFrame:
    """Replace `column` with its residual after subtracting each engineer's best-fit effect."""
    engineer_effect = F.sum(col(column) / col("engineer_weight")).alias("own_effect")
    with_effects = lookup_join(
        cells, cells.groupBy("engineer").agg(engineer_effect), ["engineer"]
    )
    return with_effects.withColumn(
        column, col(column) - col("visits") * col("own_effect")
    )
