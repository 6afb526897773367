"""Pricing rules that derive the job total and labour value for each visit line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from fieldcost.functions.columns import null_to_zero
from fieldcost.functions.money import exact_difference
from fieldcost.functions.text import matches_label, label
from fieldcost.operators.steps import StepConditions


def price_visits(visits: DataFrame, steps: StepConditions | None = None) -> DataFrame:
    """Resolve `total_sell`, record the `price_rule` applied and derive `labour`.

    Unpriced planned maintenance (PPM) falls back to the agreed price in `job_ref_1`. Quoted jobs
    numbered Q0... are priced net of materials. Labour is the total minus materials, so these
    quotes have materials deducted twice; this is an intentional business rule.
    """
    steps = steps or StepConditions()
    is_unpriced_ppm = matches_label("job_type", "PPM") & (
        null_to_zero("total_sell") == 0
    )
    is_quoted = matches_label("job_type", "QUOTED") & label("job_number").startswith(
        "Q0"
    )
    price_rule = (
        when(steps.ppm_fallback & is_unpriced_ppm, "ppm_fallback")
        .when(steps.labour & is_quoted, "quoted_net")
        .otherwise("as_exported")
    )
    net_of_materials = exact_difference(
        null_to_zero("total_sell"), null_to_zero("material_sell")
    )
    total_sell = (
        when(col("price_rule") == "ppm_fallback", col("job_ref_1"))
        .when(col("price_rule") == "quoted_net", net_of_materials)
        .otherwise(col("total_sell"))
    )
    return (
        visits.withColumn("price_rule", price_rule)
        .withColumn("total_sell", total_sell)
        .withColumn("labour", when(steps.labour, net_of_materials))
        .drop("job_ref_1")
    )
