"""List and verify the published reports at a destination, and repair them from a mirror."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from fieldcost.functions.columns import null_to_false
from fieldcost.scale.joins import semi_join
from fieldcost.scale.staging import stage
from fieldcost.sources import report_folders
from fieldcost.sources.csv_reports import sealed
from fieldcost.sources.files import dealt_by, entry_names, in_tasks, located
from fieldcost.sources.folders import HadoopFolder


def list_published_parts(spark: SparkSession, destination: str) -> DataFrame:
    """List the parts named in a destination's commit markers, using `report_folders.list_parts`.

    Each folder or standalone file there is treated as a report. Part files are not opened.
    """
    report_names = entry_names(spark, destination).toDF("report_name")
    list_fn = partial(
        report_folders.list_parts, location=located(report_names, destination)
    )
    return in_tasks(
        dealt_by(report_names, "report_name"), list_fn, report_folders.PARTS
    )


def verify_parts(parts: DataFrame, destination: str) -> DataFrame:
    """Read the listed parts and set `fault` on any that are missing or modified."""
    check_fn = partial(report_folders.check_parts, location=located(parts, destination))
    repartitioned = dealt_by(
        parts.select(*report_folders.PARTS.names), "report_name", "file_name"
    )
    return in_tasks(repartitioned, check_fn, report_folders.PARTS)


def audit_reports(
    spark: SparkSession, destination: str, mirror: str | None = None
) -> DataFrame:
    """Read every report at the destination and verify its integrity.

    Returns each `report_name` with its `state`: 'finished', 'unfinished', or 'damaged' with the
    first `fault`. Finished reports also include counts of `parts` and data `records`. With a
    mirror, `mirror_state` and `mirror_fault` describe the mirror copy, an absent copy has the state
    'missing', and `in_step` indicates whether both copies are finished and identical.
    """
    primary_states = _summarize_report_states(
        _verify_published_parts(spark, destination)
    )
    if mirror is None:
        return stage(primary_states.drop("edition"))
    comparison = _compare_with_mirror(
        primary_states, _summarize_report_states(_verify_published_parts(spark, mirror))
    )
    return stage(comparison.drop("mirror_parts", "mirror_records"))


def repair_reports(spark: SparkSession, destination: str, mirror: str) -> DataFrame:
    """Resynchronize the two copies of every report from whichever copy is intact.

    Returns each `report_name` with its `outcome`: 'in_step' if already in sync, 'mirrored' from the
    destination, 'restored' from the mirror, or 'lost' if neither copy is intact. If both are intact
    but differ, the destination takes precedence, since it is always committed first. A copy written
    by another tool has no digests and is neither trusted nor replaced: its report is 'unverified'.
    Repaired reports also include counts of `parts_copied` and total data `records`.

    Only missing or modified parts are copied, in parallel, using the same commit protocol as
    publishing. An interrupted repair is safe to rerun, but a repair must not run concurrently with
    a publisher.
    """
    parts = {
        location: stage(_verify_published_parts(spark, location))
        for location in (destination, mirror)
    }
    is_intact = col("state") == "finished"
    mirror_is_intact = col("mirror_state") == "finished"
    is_unverified = is_intact & isnull("records") | mirror_is_intact & isnull(
        "mirror_records"
    )
    outcome = (
        when(col("in_step"), "in_step")
        .when(is_unverified, "unverified")
        .when(is_intact, "mirrored")
        .when(mirror_is_intact, "restored")
        .otherwise("lost")
    )
    comparison = _compare_with_mirror(
        _summarize_report_states(parts[destination]),
        _summarize_report_states(parts[mirror]),
    )
    reports = stage(comparison.select("report_name", outcome.alias("outcome")))

    def repair(outcome: str, source: str, target: str) -> DataFrame:
        report_names = reports.filter(col("outcome") == outcome).select("report_name")
        return _copy_reports(semi_join(parts[source], report_names), source, target)

    mirrored = repair("mirrored", destination, mirror)
    restored = repair("restored", mirror, destination)
    return reports.join(mirrored.union(restored), "report_name", "left")


def _copy_reports(parts: DataFrame, source: str, target: str) -> DataFrame:
    locations = {"source": located(parts, source), "target": located(parts, target)}
    copy_fn = partial(report_folders.copy_parts, **locations)
    copied = stage(
        in_tasks(dealt_by(parts, "file_name"), copy_fn, report_folders.COPIED)
    )
    sealed(copied, [locations["target"]])
    return copied.groupBy("report_name").agg(
        count_if("was_copied").alias("parts_copied"),
        F.sum(col("records")[0]).alias("records"),
    )


def _verify_published_parts(spark: SparkSession, destination: str) -> DataFrame:
    if not HadoopFolder(spark, destination).exists():
        return spark.createDataFrame(report_folders.PARTS.empty_table())
    return verify_parts(list_published_parts(spark, destination), destination)


def _summarize_report_states(parts: DataFrame) -> DataFrame:
    fault, edition = F.min("fault"), F.max("edition")
    state = when(fault.isNotNull(), "damaged").when(edition.isNull(), "unfinished")
    aggregates = {
        "parts": count("*"),
        "records": F.sum("listed_records"),
        "edition": edition,
    }
    return parts.groupBy("report_name").agg(
        state.otherwise("finished").alias("state"),
        fault.alias("fault"),
        *[
            when(state.isNull(), aggregate).alias(name)
            for name, aggregate in aggregates.items()
        ],
    )


def _compare_with_mirror(primary: DataFrame, mirror: DataFrame) -> DataFrame:
    prefixed_mirror = mirror.toDF(
        "report_name", *[f"mirror_{name}" for name in mirror.columns[1:]]
    )
    return (
        primary.join(prefixed_mirror, "report_name", "full")
        .fillna("missing", ["state", "mirror_state"])
        .withColumn("in_step", null_to_false(col("edition") == col("mirror_edition")))
        .drop("edition", "mirror_edition")
    )
