"""Test that structs and maps reach an Arrow task unchanged after being flattened to columns and lists for transfer."""

from somnigrid.operators.flat_arrow import map_in_arrow
from tests.support import get_physical_plan


def test_round_trip_preserves_nested_values_and_nulls(spark):
    rows = [
        (1, {"a": 1.0, "b": None}, (None, {"k": "v"})),
        (2, None, None),
        (3, {}, (5, None)),
    ]
    input_df = spark.createDataFrame(
        rows,
        "id INT, `a.b` MAP<STRING, DOUBLE>, s STRUCT<n INT, m MAP<STRING, STRING>>",
    )
    actual_df = map_in_arrow(input_df, lambda batches: batches, input_df.schema)
    assert actual_df.orderBy("id").collect() == input_df.orderBy("id").collect()
    assert "part_5" in get_physical_plan(actual_df)
