"""Joins between a large table and a per-subject or per-file lookup table whose size grows with the study."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from somnigrid.functions.expressions import exprs, identifier, strings
from somnigrid.storage import checkpoint_to_shared_storage

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
ROWS_PER_SALT = 2_000_000

# Spark's 10 MB default allows for inaccurate size estimates. Lookup tables are measured, so a higher limit is safe.
_DEFAULT_BROADCAST_THRESHOLD = "64m"
_ROW_OVERHEAD_BYTES = 32

# Salt only the most frequent keys to bound the size of the salt count table. Any other key holds less than
# 1 / _MAX_SALTED_KEYS of all rows and is joined unsalted.
_MAX_SALTED_KEYS = 100_000

# Maximum number of keys to inline as literals in a query plan.
_MAX_INLINE_KEYS = 1000


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, or a negative value if broadcasting is disabled."""
    setting = spark.conf.get(BROADCAST_THRESHOLD_KEY, _DEFAULT_BROADCAST_THRESHOLD)
    amount, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", setting.lower()).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


class LookupTable:
    """A lookup table that is materialised and measured once, and chooses its join strategy by size.

    A table within the session's broadcast threshold is broadcast, which avoids shuffling the large side. Otherwise
    both sides are shuffled, and each skewed key is salted in proportion to its row count.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
    ) -> None:
        self.table = checkpoint_to_shared_storage(table)
        self._keys = list(keys)
        self._rows_per_salt = rows_per_salt
        row_bytes_expr = (
            f"octet_length(CAST(struct(*) AS STRING)) + {_ROW_OVERHEAD_BYTES}"
        )
        ((self.row_count, size_bytes),) = self.table.selectExpr(
            "count(*)", f"coalesce(sum({row_bytes_expr}), 0)"
        ).collect()
        self._fits = size_bytes <= _get_broadcast_threshold(table.sparkSession)

    def join(
        self,
        df: DataFrame,
        how: str = "inner",
        get_sizing_df: Callable[[], DataFrame] | None = None,
    ) -> DataFrame:
        """Join ``df`` to this table. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.

        Detecting skewed keys evaluates ``df`` a second time. If that is expensive, ``get_sizing_df`` can return a
        cheaper DataFrame to count, which must have at least as many rows for every key.
        """
        if self._fits:
            return df.join(broadcast(self.table), self._keys, how)
        skewed_keys_df = self._heavy_keys(get_sizing_df() if get_sizing_df else df)
        if skewed_keys_df.isEmpty():
            return df.join(self.table.hint("merge"), self._keys, how)
        hashable_cols = ", ".join(
            identifier(name) for name, dtype in df.dtypes if "map<" not in dtype
        )
        salted_df = df.join(broadcast(skewed_keys_df), self._keys, "left").selectExpr(
            "* EXCEPT (salts)",
            f"IF(salts IS NULL, 0, pmod(xxhash64({hashable_cols}), salts)) AS salt",
        )
        replicated_df = self.table.join(
            broadcast(skewed_keys_df), self._keys, "left"
        ).selectExpr(
            "* EXCEPT (salts)", "explode(sequence(0L, coalesce(salts, 1) - 1)) AS salt"
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*self._keys, "salt"], how
        ).drop("salt")

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in this table."""
        return (
            df.filter(self._key_filter) if self._key_filter else self.join(df, "semi")
        )

    def not_matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in this table."""
        return (
            df.filter(f"NOT {self._key_filter}")
            if self._key_filter
            else self.join(df, "anti")
        )

    @cached_property
    def listed_keys(self) -> list[str] | None:
        """The distinct keys, if they are strings and few enough to inline in a query plan or path glob."""
        if not self.row_count:
            return []
        keys_df = self.table.select(*self._keys)
        if self.row_count > _MAX_INLINE_KEYS or [
            dtype for _, dtype in keys_df.dtypes
        ] != ["string"]:
            return None
        return sorted({value for (value,) in keys_df.collect()})

    @property
    def _key_filter(self) -> str | None:
        """A predicate on ``listed_keys``. Unlike a join, it allows partition pruning and row group skipping."""
        if self.listed_keys is None:
            return None
        return (
            f"({self._keys[0]} IN ({strings(self.listed_keys)}))"
            if self.listed_keys
            else "false"
        )

    def _heavy_keys(self, df: DataFrame) -> DataFrame:
        salt_counts_df = df.groupBy(*self._keys).agg(
            *exprs(f"ceil(count(*) / {self._rows_per_salt}) AS salts")
        )
        return checkpoint_to_shared_storage(
            salt_counts_df.filter("salts > 1")
            .orderBy(desc("salts"))
            .limit(_MAX_SALTED_KEYS)
        )
