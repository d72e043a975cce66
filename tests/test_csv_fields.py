"""Tests for parsing many fields from CSV lines, using synthetic data."""

import re

from somnigrid.session import scoped_settings
from somnigrid.sources.csv_records import FileSet
from somnigrid.sources.headed_csv import CsvWithHeader
from tests.support import get_physical_plan, write_tree

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000


def test_wide_csv_codegen_stays_below_jit_method_limit(spark, tmp_path):
    names = [f"field_{index}" for index in range(24)]
    cells = ["1.5", '"2"', "", '""', "1f", " 3 ", "-4e1", "x", "5", "6", "7"]
    write_tree(
        tmp_path,
        {
            "a/b/c.csv": f"note,count,{','.join(names)}\n\"a,\"\"b\",9.7,{','.join(cells)}\n"
        },
    )
    fields = {
        "note": ("note", "STRING"),
        **{name: (name, "DOUBLE") for name in names},
        "n": ("count", "BIGINT"),
    }
    reader = CsvWithHeader(
        FileSet.named(spark, str(tmp_path), ["a/b/c.csv"]), ["file_uri AS path"]
    )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = reader.read(fields).select(*fields)
        method_sizes = [
            int(size)
            for size in re.findall(
                r"maxMethodCodeSize:(\d+)", get_physical_plan(df, "codegen")
            )
        ]
    expected_numbers = [1.5, 2.0, None, None, None, 3.0, -40.0, None, 5.0, 6.0, 7.0]
    assert list(df.first()) == [
        'a,"b',
        *expected_numbers,
        *[None] * (len(names) - len(cells)),
        9,
    ]
    assert max(method_sizes) < MAX_JIT_METHOD_BYTES
