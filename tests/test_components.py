"""Tests for graph contraction when edges are spread across many partitions."""

from unittest.mock import patch

from fieldcost.scale import components


def test_chains_across_partitions_converge_in_two_passes(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    edges_df = session.range(3000).selectExpr("id AS a", "id + 3 AS b")
    with patch.object(
        components, "_merge_targets", wraps=components._merge_targets
    ) as merge_spy:
        labels = dict(components.connected_components(edges_df).collect())
    assert sorted(labels) == list(range(3003))
    assert all(node % 3 == label % 3 for node, label in labels.items())
    assert len(set(labels.values())) == 3
    assert merge_spy.call_count == 2
