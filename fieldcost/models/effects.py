"""An additive group-effects model with shrinkage, fitted and applied by aggregations and joins."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from fieldcost.functions.columns import null_to_zero
from fieldcost.scale.joins import lookup_join
from fieldcost.scale.staging import stage


@dataclass(frozen=True)
class GroupEffects:
    """A global `mean` plus a table of effects per feature. Null is treated as its own category."""

    mean: float
    effects: Mapping[str, DataFrame]

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add an `estimate` column. Feature values not seen in training have zero effect."""
        df = df.withColumn("estimate", lit(self.mean))
        for feature, effect_table in self.effects.items():
            adjusted = col("estimate") + null_to_zero("effect")
            df = (
                lookup_join(df, effect_table, [feature])
                .withColumn("estimate", adjusted)
                .drop("effect")
            )
        return df


def fit_group_effects(
    training: DataFrame, outcome: Column, exposure: Column, priors: Mapping[str, float]
) -> GroupEffects:
    """Model outcome per unit of exposure, fitting each feature to the residuals of earlier ones.

    `priors` maps each feature to the exposure at which a group's effect is shrunk by half.
    Sums use decimal arithmetic, so the model does not depend on how the rows are partitioned.
    """
    group_totals = stage(
        training.groupBy(*priors).agg(
            deterministic_sum(outcome).alias("outcome"),
            deterministic_sum(exposure).alias("exposure"),
        )
    )
    observed = col("outcome")
    weight = col("exposure")
    global_rate = try_divide(deterministic_sum(observed), deterministic_sum(weight))
    mean = group_totals.agg(null_to_zero(global_rate)).first()[0]
    model = GroupEffects(mean, {})
    for feature, prior in priors.items():
        residual = deterministic_sum(observed - weight * col("estimate"))
        effect = (residual / (deterministic_sum(weight) + prior)).alias("effect")
        effect_table = stage(model.estimate(group_totals).groupBy(feature).agg(effect))
        model = GroupEffects(mean, {**model.effects, feature: effect_table})
    return model


def deterministic_sum(value: Column) -> Column:
    """Return a sum aggregate, to nine decimal places, that does not depend on row order."""
    return F.sum(value.cast("decimal(28,9)")).cast("double")
