"""Empatica wristband data: eight channels, stored in separate files and aligned into one wide table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, map_entries

from somnigrid.devices import accelerometer
from somnigrid.devices.accelerometer import CLOCK, EpochRule, FileHourCounts
from somnigrid.functions.clocks import (
    DAY,
    HOUR,
    MINUTE,
    UTC,
    DropObserver,
    floor_to_bucket,
    truncate_to_second,
    timestamp,
    unwatched,
)
from somnigrid.functions.expressions import exprs, strings
from somnigrid.functions.measures import bpm_from_interval, finite_or_null, valid_bpm
from somnigrid.operators.align import align_channels, align_crowded_channels
from somnigrid.operators.blocks import BLOCK_ID_EXPR
from somnigrid.operators.lookup import LookupTable
from somnigrid.operators.stack import union_by_name
from somnigrid.sinks.outputs import OutputStore
from somnigrid.sinks.subject_table import repartition_by_time_range
from somnigrid.sources.extra_fields import EXTRA_FIELDS_COLUMN
from somnigrid.sources.schemas import FILE_KEYS, WRISTBAND_TABLES
from somnigrid.sources.study import Study
from somnigrid.storage import checkpoint_to_shared_storage

# Output column for each channel except the accelerometer.
CHANNEL_COLUMNS = {
    "Batt": "batt_empatica",
    "Bvp": "bvp_empatica",
    "Gsr": "gsr_empatica",
    "Hr": "hr_empatica",
    "Ibi": "ibi_empatica",
    "Tag": "tag_empatica",
    "Tmp": "temp_empatica",
}

_INSTANT_KEYS = ("ts", "subject_id", "ts_machine", "minute", "day")
_DAY_EXPR = f"floor(minute / {DAY // MINUTE}) AS day"
_HOUR_EXPR = f"floor(minute / {HOUR // MINUTE})"
_PIVOT_COLUMNS = {
    "Acc": ("acc", "axes"),
    **{channel: (column, "reading") for channel, column in CHANNEL_COLUMNS.items()},
}

# A working wristband sends about 6,400 rows per minute. Far more indicates a stuck clock or heavy duplication.
SKEWED_MINUTE_ROWS = 100_000
SKEWED_DAY_ROWS = 20_000_000

# A sample's reading, with out-of-range heart rates set to null.
MASKED_READING = f"IF(channel = 'Hr', {valid_bpm('reading')}, reading)"


def samples(
    raw_df: DataFrame,
    *channels: str,
    extras: Sequence[str] = (),
    watch: DropObserver = unwatched,
) -> DataFrame:
    """Return rows with a valid timestamp for ``channels`` (default: all), with a missing ``reading`` set to null."""
    valid_df = CLOCK.place(
        raw_df.filter(f"channel IN ({strings(channels)})") if channels else raw_df,
        watch,
    )
    return valid_df.selectExpr(
        *FILE_KEYS,
        "channel",
        "ts_machine",
        "t",
        f"{finite_or_null('reading')} AS reading",
        *extras,
    )


def parse_feed_samples(
    feed_df: DataFrame, watch: DropObserver = unwatched
) -> DataFrame:
    """Return live feed rows with a valid timestamp, with the server arrival time as ``arrived_t``."""
    return CLOCK.place(feed_df, watch).selectExpr(
        "subject_id",
        "channel",
        "t",
        f"{finite_or_null('reading')} AS reading",
        f"{truncate_to_second('arrived_at')} AS arrived_t",
    )


def get_channel_series(
    raw_df: DataFrame, channel: str, condition: str = "reading IS NOT NULL"
) -> DataFrame:
    """Deduplicate a channel by subject and timestamp, keeping the minimum reading that satisfies ``condition``."""
    return (
        samples(raw_df, channel)
        .filter(condition)
        .groupBy("t", "subject_id")
        .agg(*exprs("min(reading) AS reading"))
    )


def get_sample_timestamps(
    study: Study, *channels: str, is_watched: bool = False
) -> DataFrame:
    """Return sample timestamps for ``channels`` (default: all), plus the accelerometer as channel ``Acc``."""
    observers = [
        study.watch(name) if is_watched else unwatched for name in WRISTBAND_TABLES
    ]
    accel_df = accelerometer.samples(
        study["empatica_acc"], watch=observers[0]
    ).selectExpr(*FILE_KEYS, "'Acc' AS channel", "ts_machine", "t")
    return (
        samples(study["empatica_channels"], *channels, watch=observers[1])
        .drop("reading")
        .unionByName(accel_df)
    )


def _local_minute_expr(zone: str) -> str:
    local_micros = (
        "t"
        if zone == UTC
        else floor_to_bucket(MINUTE, truncate_to_second(timestamp("t", zone)))
    )
    return f"{local_micros} div {MINUTE} AS minute"


def _count_rows_per_minute(study: Study, zone: str) -> DataFrame:
    """Count rows as ``n`` per subject and minute; accelerometer rows are also grouped by file and hour."""
    group_keys = (
        "subject_id",
        "IF(channel = 'Acc', source_file, NULL) AS source_file",
        f"{BLOCK_ID_EXPR} AS block",
    )
    grouped = get_sample_timestamps(study, *CHANNEL_COLUMNS, is_watched=True).groupBy(
        *exprs(*group_keys, _local_minute_expr(zone))
    )
    return checkpoint_to_shared_storage(grouped.agg(*exprs("count(*) AS n")))


def _union_channels(
    study: Study, zone: str, rule: EpochRule, hour_counts: FileHourCounts
) -> DataFrame:
    """Union all eight channels. Each row has its alignment keys and either accelerometer ``axes`` or a ``reading``.

    Any extra fields are nested in both columns as an array of map entries, because maps are not comparable.
    """
    tables = [study.with_extras(name) for name in WRISTBAND_TABLES]
    extras = max(table_extras for _, table_extras in tables)

    def with_extra_entries(df: DataFrame, table_extras: list[str]) -> DataFrame:
        return df.withColumn(
            EXTRA_FIELDS_COLUMN,
            map_entries(
                EXTRA_FIELDS_COLUMN
                if table_extras
                else lit(None).cast("MAP<STRING, STRING>")
            ),
        )

    accel_df, channels_df = (
        with_extra_entries(df, table_extras) if extras else df
        for df, table_extras in tables
    )
    axes_expr = f"struct({', '.join([*accelerometer.AXES, *accelerometer.LEVEL_COLUMNS, *extras])}) AS axes"
    labeled_df = accelerometer.label_samples(
        accel_df, rule, hour_counts, extras
    ).selectExpr("*", "'Acc' AS channel", axes_expr)
    return union_by_name(
        [labeled_df, samples(channels_df, *CHANNEL_COLUMNS, extras=extras)]
    ).selectExpr(
        f"{timestamp('t', zone)} AS ts",
        "subject_id",
        "ts_machine",
        _local_minute_expr(zone),
        _DAY_EXPR,
        "channel",
        "axes",
        f"struct(reading, {EXTRA_FIELDS_COLUMN}) AS reading" if extras else "reading",
    )


def _select_output_columns(aligned_df: DataFrame) -> DataFrame:
    has_extras = EXTRA_FIELDS_COLUMN in aligned_df.schema["acc"].dataType.names
    readings = {
        column: f"{column}.reading" if has_extras else column
        for column in CHANNEL_COLUMNS.values()
    }
    channel_extras = f"array_compact(array({', '.join(f'{column}.{EXTRA_FIELDS_COLUMN}' for column, _ in _PIVOT_COLUMNS.values())}))"
    merge_lambda = "(fields, own) -> map_zip_with(fields, map_from_entries(own), (name, one, other) -> coalesce(one, other))"
    extras_expr = f"aggregate({channel_extras}, CAST(map() AS MAP<STRING, STRING>), {merge_lambda}) AS {EXTRA_FIELDS_COLUMN}"
    return aligned_df.selectExpr("*", "acc.*").selectExpr(
        "subject_id",
        "ts",
        *accelerometer.FEATURES,
        *(f"{reading} AS {column}" for column, reading in readings.items()),
        f"{bpm_from_interval(readings['ibi_empatica'])} AS hr_ibi_empatica",
        *([extras_expr] if has_extras else []),
    )


def normalize(
    study: Study,
    zone: str = UTC,
    rule: EpochRule = EpochRule(),
    partition_by_day: bool = True,
    crowded_above: int = SKEWED_MINUTE_ROWS,
) -> DataFrame:
    """Align each subject's channels on exact receiver timestamps and derive heart rate from inter-beat intervals.

    Timestamps are matched before rounding to microseconds, and duplicate timestamps fan out as in a join. Missing
    channels yield nulls, and extra fields stay with their rows. The raw tables are scanned twice: a column-pruned
    count first finds the epoch offsets and skewed days. Channels are then aligned in one shuffle by subject and hour,
    or by subject and day with ``partition_by_day``, which a time-ordered write can reuse. Only skewed days take a
    different path: their subjects are read separately, skewed minutes are spread across tasks, and the days are
    repartitioned by time range.
    """
    counts_df = _count_rows_per_minute(study, zone)
    day_keys = ["day", "subject_id"]
    minute_counts_df = counts_df.groupBy("minute", "subject_id").agg(
        *exprs("sum(n) AS n")
    )
    is_skewed_expr = (
        f"max(n) > {crowded_above} OR sum(n) > {SKEWED_DAY_ROWS} AS is_crowded"
    )
    skewed_days_df = (
        minute_counts_df.groupBy(*exprs(_DAY_EXPR, "subject_id"))
        .agg(*exprs(is_skewed_expr))
        .filter("is_crowded")
    )
    hour_counts_df = (
        counts_df.filter("source_file IS NOT NULL")
        .groupBy("block", *FILE_KEYS)
        .agg(*exprs("sum(n) AS n"))
    )

    def align_unskewed(df: DataFrame) -> DataFrame:
        return align_channels(
            df,
            _INSTANT_KEYS,
            _PIVOT_COLUMNS,
            ["day" if partition_by_day else _HOUR_EXPR, "subject_id"],
        )

    if skewed_days_df.isEmpty():
        return _select_output_columns(
            align_unskewed(
                _union_channels(
                    study, zone, rule, FileHourCounts(hour_counts_df, False)
                )
            )
        )
    skewed_days = LookupTable(skewed_days_df.select(day_keys), day_keys)
    skewed_subjects = LookupTable(
        skewed_days.table.select("subject_id").distinct(), ["subject_id"]
    )
    skewed_minutes = LookupTable(
        minute_counts_df.filter(f"n > {crowded_above}"), ["minute", "subject_id"]
    )
    unskewed_subjects_df = _union_channels(
        study.narrowed(skewed_subjects.not_matching),
        zone,
        rule,
        FileHourCounts(hour_counts_df, False),
    )
    skewed_subjects_df = checkpoint_to_shared_storage(
        _union_channels(
            study.choosing(skewed_subjects),
            zone,
            rule,
            FileHourCounts(hour_counts_df, True),
        )
    )
    unskewed_minutes_df = align_channels(
        skewed_minutes.not_matching(skewed_days.matching(skewed_subjects_df)),
        _INSTANT_KEYS,
        _PIVOT_COLUMNS,
    )
    aligned_skewed_df = unskewed_minutes_df.unionByName(
        align_crowded_channels(
            skewed_minutes.matching(skewed_subjects_df), _INSTANT_KEYS, _PIVOT_COLUMNS
        )
    )
    aligned_unskewed_df = align_unskewed(
        unskewed_subjects_df.unionByName(skewed_days.not_matching(skewed_subjects_df))
    )
    return _select_output_columns(
        aligned_unskewed_df.unionByName(
            repartition_by_time_range(aligned_skewed_df)
            if partition_by_day
            else aligned_skewed_df
        )
    )


def normalize_empatica(
    spark: SparkSession,
    study_dir: str,
    output_dir: str | None = None,
    zone: str = UTC,
    subjects: Sequence[str] | None = None,
) -> DataFrame:
    """Write the aligned table per subject, sorted by time and with all fields; return only the known columns."""
    outputs = OutputStore(spark, output_dir)
    study = outputs.open_study(study_dir, subjects, WRISTBAND_TABLES)
    return outputs.store_device("empatica", normalize(study, zone), study).drop(
        EXTRA_FIELDS_COLUMN
    )
