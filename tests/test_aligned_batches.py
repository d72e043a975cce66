"""Test that channels are aligned batch by batch, without aggregating by timestamp."""

from somnigrid.operators.align import align_channels
from tests.support import get_physical_plan, collect_sorted_tuples


def test_aligns_timestamp_whose_input_and_output_span_multiple_batches(spark):
    channel_expr = "CASE WHEN id % 60000 = 0 THEN 'B' ELSE 'A' END AS channel"
    input_df = spark.range(120_002).selectExpr(
        "IF(id < 120000, 0D, double('NaN')) AS stamp", channel_expr, "struct(id) AS x"
    )
    aligned_df = align_channels(
        input_df, ["stamp"], {name: (name.lower(), "x") for name in "ABC"}
    )
    assert "Aggregate" not in get_physical_plan(aligned_df)
    assert collect_sorted_tuples(
        aligned_df.selectExpr("count(*)", "count(DISTINCT a, b)", "count(c)")
    ) == [(239_997, 239_997, 0)]
