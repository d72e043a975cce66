"""Device timestamp parsing and time arithmetic.

Jobs represent time as the column ``t``: integer microseconds since 1970-01-01 00:00:00. This keeps buckets, gaps
and window frames exact, and makes results independent of the session time zone. Jobs convert it to
``TIMESTAMP_NTZ`` on output. A timestamp is valid if it is a real date and time in the years 1970 to 2099.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from somnigrid.functions.expressions import evaluated_once, string_literal
from somnigrid.functions.measures import finite_or_null

MILLISECOND = 1_000
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

UTC = "UTC"

_SECONDS_1900_TO_1970 = 2_208_988_800
_SECONDS_1970_TO_2100 = 4_102_444_800
MAX_VALID_MICROS = _SECONDS_1970_TO_2100 * SECOND
_VALID_YEAR_PATTERN = r"(?:19[7-9]\d|20\d\d)"


def timestamp(micros: str = "t", zone: str = UTC) -> str:
    """Convert epoch microseconds to ``TIMESTAMP_NTZ``, shifting from UTC to local time if a ``zone`` is given."""
    utc_ts = f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    return (
        utc_ts
        if zone == UTC
        else f"convert_timezone('UTC', {string_literal(zone)}, {utc_ts})"
    )


def truncate_to_second(timestamp_ntz: str) -> str:
    """Truncate a ``TIMESTAMP_NTZ`` to the second and return it as epoch microseconds.

    Counting from 1900 makes pre-1970 local times round down too. They occur when a clock resets to 1970 west of UTC.
    """
    seconds_since_1900 = (
        f"CAST({timestamp_ntz} - TIMESTAMP_NTZ'1900-01-01 00:00:00' AS BIGINT)"
    )
    return f"(({seconds_since_1900} - {_SECONDS_1900_TO_1970}) * {SECOND})"


def floor_to_bucket(width: int, micros: str = "t") -> str:
    """Round a timestamp down to the start of its bucket of ``width`` microseconds."""
    return f"({micros} - pmod({micros}, {width}L))"


def time_of_day(micros: str = "t") -> str:
    """Return the number of whole seconds since midnight."""
    return f"CAST(pmod({micros}, {DAY}) div {SECOND} AS INT)"


class DropObserver(Protocol):
    """A pass-through step that counts dropped records. ``reason`` evaluates to null for rows that are kept."""

    def __call__(
        self, rows: DataFrame, reason: str, record_count: str = "1"
    ) -> DataFrame: ...


def unwatched(rows: DataFrame, reason: str, record_count: str = "1") -> DataFrame:
    """No-op ``DropObserver`` that returns the rows without counting anything."""
    return rows


class Clock(ABC):
    """Base class for parsing a device's timestamp format."""

    @property
    @abstractmethod
    def written(self) -> str:
        """The raw timestamp as recorded by the device, as a string."""

    @property
    @abstractmethod
    def micros(self) -> str:
        """The timestamp in epoch microseconds, or null if it is invalid."""

    @property
    @abstractmethod
    def fault(self) -> str:
        """The rejection reason for an invalid timestamp."""

    def place(self, rows: DataFrame, observer: DropObserver = unwatched) -> DataFrame:
        """Add the parsed timestamp as ``t`` and drop rows where it is invalid."""
        parsed_df = evaluated_once(rows.selectExpr("*", f"{self.micros} AS t"), "t")
        return observer(parsed_df, f"IF(t IS NULL, {self.fault}, NULL)").filter(
            "t IS NOT NULL"
        )


@dataclass(frozen=True)
class EpochSeconds(Clock):
    """Timestamps in fractional epoch seconds, rounded half-even to microseconds."""

    column: str

    @property
    def readable(self) -> str:
        """A range predicate that is pushed down to the Parquet scan. The bounds allow for rounding and reject NaN."""
        return f"({self.column} >= -0.0000005D AND {self.column} < {_SECONDS_1970_TO_2100 - 1}.9999995D)"

    @property
    def _converted(self) -> str:
        whole_seconds = f"floor({self.column})"
        return f"({whole_seconds} * {SECOND} + CAST(rint(({self.column} - {whole_seconds}) * {SECOND}) AS BIGINT))"

    @property
    def written(self) -> str:
        return f"CAST({self.column} AS STRING)"

    @property
    def micros(self) -> str:
        return f"IF({self.readable}, {self._converted}, NULL)"

    @property
    def fault(self) -> str:
        return f"IF({finite_or_null(f'double({self.column})')} IS NULL, 'missing', 'out_of_range')"

    def place(self, rows: DataFrame, observer: DropObserver = unwatched) -> DataFrame:
        observed_df = observer(rows, f"IF({self.readable}, NULL, {self.fault})")
        return observed_df.filter(self.readable).selectExpr(
            "*", f"{self._converted} AS t"
        )


@dataclass(frozen=True)
class EpochMillis(EpochSeconds):
    """Timestamps in integer epoch milliseconds."""

    @property
    def readable(self) -> str:
        return (
            f"({self.column} >= 0 AND {self.column} < {_SECONDS_1970_TO_2100 * 1000})"
        )

    @property
    def _converted(self) -> str:
        return f"({self.column} * {MILLISECOND})"


@dataclass(frozen=True)
class TextClock(Clock):
    """Timestamps of exactly ``year-month-day``, a separator and ``hour:minute:second``. Zero padding is optional."""

    text: str
    separator: str = " "

    def _has_form(self, year_pattern: str) -> str:
        return rf"({self.text} RLIKE r'^{year_pattern}-\d\d?-\d\d?{self.separator}\d\d?:\d\d?:\d\d?\z')"

    @property
    def written(self) -> str:
        return self.text

    @property
    def micros(self) -> str:
        parsed_ts = (
            f"try_cast(replace({self.text}, '{self.separator}', ' ') AS TIMESTAMP_NTZ)"
        )
        return f"IF({self._has_form(_VALID_YEAR_PATTERN)}, {truncate_to_second(parsed_ts)}, NULL)"

    @property
    def fault(self) -> str:
        matches_any_year = self._has_form(r"\d{4}")
        return f"""CASE WHEN {self.text} IS NULL OR trim({self.written}) = '' THEN 'missing'
                        WHEN {self._has_form(_VALID_YEAR_PATTERN)} THEN 'no_such_time'
                        WHEN {matches_any_year} THEN 'out_of_range'
                        ELSE 'malformed' END"""


@dataclass(frozen=True, kw_only=True)
class CompositeClock(TextClock):
    """A ``TextClock`` whose string is concatenated or extracted from the device's raw ``fields``."""

    fields: tuple[str, ...]

    @property
    def written(self) -> str:
        return f"nullif(concat_ws(' ', {', '.join(self.fields)}), '')"
