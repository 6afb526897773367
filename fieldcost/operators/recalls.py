"""Derive job families and attribute each recall to the responsible engineer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, instr, substr, substring_index, when

from fieldcost.functions.columns import nulls_last
from fieldcost.functions.text import matches_label, strip
from fieldcost.scale.groups import GroupOperations
from fieldcost.scale.ordered import last_non_null_before

# Sort positions within a family for jobs with a missing or non-integer suffix.
_NO_SUFFIX_SEQ = -1
_INVALID_SUFFIX_SEQ = 9999


def job_family() -> Column:
    """Return the trimmed job number up to its first '/'."""
    return substring_index(strip("job_number"), "/", 1)


def with_family(visits: DataFrame) -> DataFrame:
    """Add `family` and `family_seq`, the job's sort position parsed from the text after the first '/'."""
    suffix = strip(substr("job_number", instr("job_number", "/") + 1))
    family_seq = (
        when(~col("job_number").contains("/") | (suffix == ""), _NO_SUFFIX_SEQ)
        .when(suffix.rlike(r"\A[+-]?\d{1,18}\z"), suffix.try_cast("long"))
        .when(col("job_number").isNotNull(), _INVALID_SUFFIX_SEQ)
    )
    return visits.withColumns({"family": job_family(), "family_seq": family_seq})


def with_recall_blame(
    visits: DataFrame, families: GroupOperations, **also: str
) -> DataFrame:
    """Add `engineer_recall` to each lead visit that is a recall.

    A recall is attributed to the closest preceding lead visit with a non-null engineer in the same
    family and file, even if it has the same job or engineer. Assistant visits are ignored. `also`
    maps additional output columns to their source columns on the attributed visit.
    """
    is_lead = ~col("assisting") & col("family").isNotNull()
    is_attributable = is_lead & col("engineer").isNotNull()
    is_recall = is_lead & matches_label("job_type", "RECALL")
    order_by = ["family_seq", *nulls_last("engineer", "job_travel"), "row_id"]
    previous_lead_values = {
        name: last_non_null_before(when(is_attributable, col(source)))
        for name, source in {"engineer_recall": "engineer", **also}.items()
    }
    return families.scan(visits, order_by, **previous_lead_values).withColumns(
        {name: when(is_recall, col(name)) for name in previous_lead_values}
    )
