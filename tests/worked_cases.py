"""Small synthetic studies that cover each job's boundary conditions, with hand-computed expected results.

Input and result times are offsets in seconds from ``START``. The default subject ID is S.
"""

from datetime import datetime
from math import nan, sqrt
from typing import NamedTuple

from somnigrid.audits import (
    exports,
    file_contents,
    heart_rate_faults,
    live_feed,
    quarantine,
    wristband,
)
from somnigrid.devices import fitbit, polar
from somnigrid.devices.ecg import import_external_tables
from somnigrid.heart_rate import by_phase, comparison, seconds, series
from somnigrid.physiology import arousal, exercise, sleep, sleep_scoring, variability
from somnigrid.plans import resampling, scored_epochs, visits
from somnigrid.streaming import heart_rates as live_heart_rates
from somnigrid.streaming import wristband as live_wristband
from tests.support import add_seconds, epoch_seconds

# DST ends in Berlin: the UTC hour starting here and the next one map to the same local hour.
START = datetime(2024, 10, 27)
E = epoch_seconds(START)
END_OF_2099 = epoch_seconds(datetime(2100, 1, 1)) - E


class Case(NamedTuple):
    """Raw input tables and the ordered rows expected after filtering by ``where`` and selecting ``columns``, if given."""

    tables: dict
    rows: list
    where: str = "true"
    columns: tuple = ()


def study(*parts):
    return {
        name: [row for part in parts for row in part.get(name, [])]
        for part in parts
        for name in part
    }


def wristband_table(*offsets, ax=128.0):
    return {
        "empatica_acc": [
            ("S", "f", E + offset, None, ax, 0.0, 0.0) for offset in offsets
        ]
    }


def minute_of_movement(minute, amplitude, num_samples=8):
    """Build samples whose magnitude alternates around 1 g by ``amplitude``, which equals the minute's movement value."""
    return study(
        *(
            wristband_table(60 * minute + i, ax=128 * (1 + amplitude * (-1) ** i))
            for i in range(num_samples)
        )
    )


def channel(name, *readings, file="f"):
    return {
        "empatica_channels": [
            ("S", file, name, E + offset, None, value) for offset, value in readings
        ]
    }


def watch(*readings, file="f", subject="S"):
    return {
        "ticwatch_rows": [
            (subject, file, round((E + offset) * 1000), bpm) for offset, bpm in readings
        ]
    }


def tracker_table(*readings, level=1):
    level_flags = [float(level == code) for code in range(1, 5)]
    return {
        "fitbit_rows": [
            (
                "S",
                "f",
                f"{add_seconds(START, offset):%Y-%m-%d_%H:%M:%S}",
                *level_flags,
                bpm,
            )
            for offset, bpm in readings
        ]
    }


def ecg(*readings, file="f"):
    return {
        "ecg_rows": [
            ("S", file, f"{add_seconds(START, offset)}.9", bpm)
            for offset, bpm in readings
        ]
    }


def chest_strap_table(first_offset, *heart_rates):
    start_time = f"{add_seconds(START, first_offset - 1):%d-%m-%Y,%H:%M:%S}"
    return {
        "polar_files": [
            (
                "S",
                f"f{first_offset}",
                f"Date,Start time\n{start_time}\nHR (bpm)\n"
                + "\n".join(map(str, heart_rates)),
            )
        ]
    }


def bed_sensor_table(*readings):
    csv_text = "timestamp_from_machine,HR,RR\n" + "".join(
        f"{E + offset},{hr},{rr}\n" for offset, hr, rr in readings
    )
    return {"emfit_files": [("S", "f", csv_text)]}


def apple_watch_table(file, *readings):
    return {
        "applewatch_rows": [
            ("S", file, *str(add_seconds(START, offset)).split(), bpm)
            for offset, bpm in readings
        ]
    }


def export_files_table(**offset_by_file):
    return {
        "export_files": [
            (i, f"S/{name}", 1, add_seconds(START, offset_by_file[name]))
            for i, name in enumerate(offset_by_file)
        ]
    }


def scores(*stages):
    return {
        "sleep_scores": [
            ("S", "Scorer1", add_seconds(START, offset), stage)
            for offset, stage in stages
        ]
    }


def constant_readings(offsets, value):
    return [(offset, value) for offset in offsets]


def skin_sensor_tables(minutes, temperature, conductance):
    offsets = [60 * minute for minute in minutes]
    return study(
        channel("Tmp", *constant_readings(offsets, temperature)),
        channel("Gsr", *constant_readings(offsets, conductance)),
    )


AUDIT_CASES = {
    exports.missing_exports: Case(
        {
            "export_files": [
                (1, "Subject1_a/Empatica/subject_Hr_Ibi", 5, START),
                (2, "Subject1_b/Empatica/subject_Hr", 2, START),
                (3, "Subject1_a/Fitbit/subject.csv", 0, START),
                (4, "Subject1_a/Ticwatch/Subject.csv", 9, START),
            ]
        },
        [("Hr", 2, 7, False), ("Ibi", 1, 5, False), ("fitbit", 1, 0, True)],
        where="file_count > 0 OR NOT is_missing",
    ),
    exports.copied_recordings: Case(
        study(
            channel("Hr", (0, None), (1, 60), file="a"),
            channel("Hr", (1, 60), (0, None), file="B"),
            channel("Hr", (0, nan), (1, 60), file="c"),
            channel("Hr", (0, None), (1, 60), (1, 60), file="d"),
            {"emfit_files": [("S", "e", ""), ("S", "f", ""), ("T", "g", "")]},
        ),
        [("emfit_files", "f", "e", 2), ("empatica_channels", "a", "B", 2)],
    ),
    exports.overlapping_recordings: Case(
        study(
            watch((0, 0), (10.1, 0), file="a"),
            watch((10.9, 0), (20, 0), file="b"),
            watch((21, 0), file="c"),
        ),
        [("ticwatch_rows", "a", "b", 10, 10, 1)],
    ),
    file_contents.polar_recordings: Case(
        study(
            chest_strap_table(1, 39, 40, 200, 201),
            chest_strap_table(9),
            {"polar_files": [("S", "g", 'Sport\n"a,b"\nHR (bpm)\n99')]},
        ),
        [
            ("f1", None, 0, 4, 4, 2, "ok"),
            ("f9", None, 8, 8, 0, 0, "empty"),
            ("g", "a,b", None, None, 1, 1, "bad_start"),
        ],
    ),
    file_contents.emfit_column_profile: Case(
        {
            "emfit_files": [
                ("S", "a", '"HR",hr,HR\n1,x,99\nNaN'),
                ("S", "b", "hr,HR\n\n,-3"),
            ]
        },
        [("HR", 2, 1, 2, 3, 2, -3, 1), ("hr", 2, 1, 2, 3, 0, None, None)],
    ),
    quarantine.quarantine_unreadable_rows: Case(
        chest_strap_table(END_OF_2099 - 1, 60, 61, 62),
        [(3, 2)],
        columns=("record_count", "rejected_count"),
    ),
    wristband.channel_fanout_audit: Case(
        study(
            wristband_table(0, 0, 1, 2),
            channel("Tmp", *constant_readings([0, 0, 0, 1], None)),
            channel("Other", (2, 1)),
        ),
        [(8, 3, 2, 1, 8, 6)],
    ),
    wristband.sampling_rate_audit: Case(
        study(wristband_table(3599, 3599, 3599.5, 3601), channel("Tag", (0, 1))),
        [("f", "Acc", 4, 3, 1, 1.5, 1), ("f", "Tag", 1, 1, None, None, None)],
    ),
    wristband.wristband_clock_drift: Case(
        {
            "empatica_acc": [
                ("S", "f", E + offset, device_ts, 0, 0, 0)
                for offset, device_ts in [(0, E - 2), (1000, E + 997), (5, -1)]
            ]
        },
        [("f", 2, 1000, 2, 1000)],
    ),
    wristband.off_wrist_periods: Case(
        study(
            skin_sensor_tables([0, 5, 10, 16, 17, 19, 20, 22, 23], 29, 0.04),
            skin_sensor_tables([18], 30, 0.04),
            skin_sensor_tables([21], 29, 0.05),
        ),
        [(0, 600, 3, 29)],
    ),
    heart_rate_faults.heart_rate_mask_audit: Case(
        study(
            watch(*enumerate([None, nan, 39.9, 40, 200, 200.1])),
            channel("Ibi", (0, 0), (1, 1.5)),
        ),
        [("ibi_empatica", 2, 1, 0, 0, 1), ("ticwatch", 6, 2, 1, 1, 2)],
    ),
    heart_rate_faults.recording_gaps: Case(
        watch(*constant_readings([0, 120, 241, 21841, 43442], 60), (200, 0)),
        [
            ("ticwatch", 120, 241, 121, False),
            ("ticwatch", 241, 21841, 21600, False),
            ("ticwatch", 21841, 43442, 21601, True),
        ],
    ),
    heart_rate_faults.phase_coverage: Case(
        study(
            chest_strap_table(0, *[100] * 11),
            watch(*constant_readings([0, 3, 4, 10], 60)),
        ),
        [
            ("activity", "fitbit", 9, 0, 0, 9),
            ("activity", "polarh10", 9, 9, 1, 0),
            ("activity", "ticwatch", 9, 2, 2 / 9, 5),
        ],
        where="source IN ('fitbit', 'polarh10', 'ticwatch')",
    ),
    heart_rate_faults.stuck_sensor_runs: Case(
        watch(
            *constant_readings([*range(14), 120], 60),
            *constant_readings([*range(200, 214), 319], 61),
            *constant_readings([*range(400, 414), 533, 654], 62),
            *constant_readings(range(700, 840, 10), 63),
        ),
        [("ticwatch", 0, 120, 15, 60), ("ticwatch", 400, 533, 15, 62)],
    ),
    heart_rate_faults.heart_rate_spikes: Case(
        watch(
            *constant_readings(
                [0, 1, 2, 120, 300, 301, 302, 303, 600, 601, 602, 721], 60
            ),
            (60, 86),
            (304, 85),
            (660, 99),
        ),
        [("ticwatch", 60, 86, 60, 5)],
    ),
    live_feed.reconcile_live_feed: Case(
        study(
            channel("Gsr", (0, 0.0), (1, None), (2, 5), (2, 5)),
            {
                "empatica_feed": [
                    ("S", "Gsr", E + event_s, value, add_seconds(START, arrival_s))
                    for event_s, value, arrival_s in [
                        (0, -0.0, 4),
                        (0, 0.0, 90),
                        (1, nan, 0),
                        (1, nan, 0),
                        (2, 6, 99),
                    ]
                ]
            },
        ),
        [("Gsr", 0, 2, 1, 1, 1, 1.5, 4)],
    ),
}

HEART_RATE_CASES = {
    seconds.heart_rate_seconds: Case(
        study(
            watch((0, 40), (0.5, 39), (0.999, 50)),
            ecg((0, 70), file="x_raw.csv"),
            chest_strap_table(END_OF_2099 - 1, 200, 61),
        ),
        [("polarh10", END_OF_2099 - 1, 200, 1), ("ticwatch", 0, 45, 2)],
    ),
    polar.normalize_polar: Case(
        chest_strap_table(END_OF_2099, 61), [(END_OF_2099, 61)]
    ),
    by_phase.phase_heart_rate_summary: Case(
        study(
            wristband_table(0.9),
            watch(
                (0, 99),
                (1, 50),
                (2, 50),
                (1799, 80),
                (1800, 99),
                (2100, 99),
                (2101, 45),
                (7500, 99),
            ),
        ),
        [
            ("resting", "ticwatch", 3, 60, 50, 50, 80, 1),
            ("sleeping", "ticwatch", 1, 45, 45, 45, 45, 0.75),
        ],
    ),
    by_phase.cohort_protocol_curve: Case(
        study(
            wristband_table(10),
            watch((9, 99), (10, 50), (69, 70), (7509, 55), (7510, 99)),
            {"empatica_acc": [("T", "f", E, None, 1, 0, 0)]},
            watch((0, 80), subject="T"),
        ),
        [("ticwatch", 0, 2, 70, 62, 70, 78), ("ticwatch", 124, 1, 55, 55, 55, 55)],
    ),
    comparison.device_agreement: Case(
        study(
            chest_strap_table(0, 100, 100, 100, 100),
            ecg((1, 90)),
            watch((0, 150), (1, 93), (2, 99)),
        ),
        [
            (
                "ticwatch",
                "activity",
                2,
                1,
                1,
                2,
                sqrt(5),
                1 - 1.96 * sqrt(8),
                1 + 1.96 * sqrt(8),
            )
        ],
    ),
    comparison.device_pair_concordance: Case(
        study(tracker_table((0, 60), (60, 80), (120, 99)), watch((59, 70), (119, 90))),
        [("fitbit", "ticwatch", 2, -10, 1, 2 / 3)],
    ),
    comparison.error_by_activity_level: Case(
        study(
            tracker_table((0, None), level=2),
            tracker_table((0, None), level=3),
            ecg((60, 100), (61, 50)),
            watch((60, 90), (61, 60)),
        ),
        [("ticwatch", 0, 1, 10, 10, 20), ("ticwatch", 3, 1, -10, 10, 10)],
    ),
    comparison.device_clock_lag: Case(
        study(
            ecg(*((offset, 60 + offset % 2 * 10) for offset in range(-1, 31))),
            watch(*((offset, 70 - offset % 2 * 10) for offset in range(30))),
            tracker_table(*constant_readings(range(29), 60)),
        ),
        [("ticwatch", -1, 30, 0, 10)],
    ),
    comparison.nearest_reference_reading: Case(
        study(
            ecg((3595, 61), (3605, 62)),
            watch(*constant_readings([3589, 3590, 3600, 3601, 3611], 70)),
        ),
        [
            (3589, None, None),
            (3590, 61, 5),
            (3600, 61, -5),
            (3601, 62, 4),
            (3611, None, None),
        ],
        columns=("ts", "ecg_bpm", "offset_s"),
    ),
    series.fill_heart_rate_gaps: Case(
        tracker_table((0, 60), (10, 0), (20, 80), (41, 90)),
        [
            *((offset, 60 + offset, 0 < offset < 20) for offset in range(21)),
            (41, 90, False),
        ],
    ),
    series.rolling_heart_rate: Case(
        study(chest_strap_table(0, 100), chest_strap_table(59, 110, 130)),
        [
            (0, 100, 1, 100, 100, 100, None),
            (59, 110, 2, 105, 100, 110, None),
            (60, 130, 2, 120, 110, 130, 30),
        ],
    ),
    series.consensus_heart_rate: Case(
        study(
            ecg((0, 60), (10, 60), (20, 60)),
            tracker_table((9, 45), (19, 44)),
            watch((0, 75), (10, 76), (20, 160)),
        ),
        [
            (0, 3, 60, 45, 75, None),
            (10, 3, 60, 44, 76, "fitbit"),
            (20, 2, 110, 60, 160, None),
        ],
    ),
}

SIGNAL_CASES = {
    visits.visit_phases: Case(
        study(
            wristband_table(0, 21600, 43201),
            chest_strap_table(-1, 100),
            chest_strap_table(43199, 100, 100, 100),
        ),
        [
            (1, "activity", 43199, 43200),
            (1, "resting", 0, 1800),
            (2, "activity", 43201, 43201),
            (2, "resting", 43201, 45001),
        ],
        where="phase != 'sleeping'",
    ),
    resampling.downsample_channels: Case(
        study(
            channel("Hr", (0, 40), (29.999, 50), (1, 39), (30, 201)),
            wristband_table(30, ax=64.0),
        ),
        [("Hr", 0, 2, 45, 40, 50), ("ax", 30, 1, 0.5, 0.5, 0.5)],
        where="signal_name NOT IN ('ay', 'az')",
    ),
    resampling.site_zone_clock: Case(
        study(
            watch((0, 60), (3600.9, 70), (7200, 39)), bed_sensor_table((7200, 200, 0))
        ),
        [(7200, 7200, None, None, 65), (10800, 10800, None, 200, None)],
    ),
    variability.heart_rate_variability: Case(
        channel(
            "Ibi",
            *constant_readings(range(28), 1.0),
            (0, 1.2),
            (28.5, 1.5),
            (40, 0.5),
            (41, 1.51),
            *constant_readings(range(300, 329), 1.0),
        ),
        [(0, 30, 1000, sqrt(500_000 / 29), 28, sqrt(250_000 / 28), 1 / 28)],
    ),
    arousal.skin_conductance_responses: Case(
        channel("Gsr", (0, 0.1), (0.6, 0.15), (1, 0.15), (1.5, 0.199), (2.101, 0.9)),
        [(0, 0.6, 0.6, 0.1, 0.05)],
    ),
    arousal.tag_event_response: Case(
        study(
            channel("Tag", (1000, None), (1000, 1)),
            channel(
                "Gsr",
                (40, 1e18),
                (879.999, 1e18),
                (880, 0.4),
                (999, 0.6),
                (1000, 0.7),
                (1120, 1e18),
            ),
            channel("Hr", (999, 39), (1119, 40)),
        ),
        [
            (1000, "Gsr", 2, 0.5, 1, 0.7),
            (1000, "Hr", 0, None, 1, 40),
            (1000, "Tmp", 0, None, 0, None),
        ],
    ),
    sleep.sleep_wake_minutes: Case(
        study(
            minute_of_movement(3, 0.5),
            minute_of_movement(4, 0.9, 7),
            *(minute_of_movement(minute, 0) for minute in (0, 7, 10)),
        ),
        [
            (0, 0, 0, True),
            (180, 0.5, 115 / 284, False),
            (420, 0, 53 / 336, False),
            (600, 0, 0, True),
        ],
    ),
    sleep.sleep_summary: Case(
        study(
            *(minute_of_movement(minute, 0) for minute in (0, 35, 50, 125)),
            *(minute_of_movement(minute, 0.5) for minute in (40, 100, 110)),
            bed_sensor_table((3000, 50, 10), (3059, 0, 20), (3060, 99, 99)),
        ),
        [(4, 1, 0.25, 900, 1, 50, 15)],
    ),
    sleep_scoring.validate_sleep_wake: Case(
        study(
            minute_of_movement(0, 0),
            minute_of_movement(10, 0.5),
            scores(
                (0, "deep"),
                (1, "artefact"),
                (30, "wake"),
                (600, "wake"),
                (630, "wake"),
                (659, "rem"),
                (660, "rem"),
            ),
        ),
        [("cohort", 1, 1, 1, 0, 1, 0.5, 0.4), ("subject", 1, 1, 1, 0, 1, 0.5, 0.4)],
    ),
    scored_epochs.publish_scored_epochs: Case(
        study(
            watch((0, 60), (0.3, 60), (0.6, 60), (1, 0), (29, 70), (30, 80)),
            scores((29, "rem"), (30, "rem"), (59, "wake"), (60, "deep")),
        ),
        [(0, "rem", 3, 65, None)],
        columns=("epoch_ts", "stage", "second_count", "hr_ticwatch", "hr_fitbit"),
    ),
    exercise.activity_bouts: Case(
        study(
            tracker_table(
                *constant_readings([0, 60, 120, 180, 360, 420, 480, 540], 100), level=3
            ),
            tracker_table((299, 0), level=4),
            tracker_table((241, 150), (300, 99), level=2),
        ),
        [(0, 240, 5, 1, 110)],
    ),
    exercise.exercise_recovery: Case(
        study(
            chest_strap_table(0, 150, 150, 149),
            chest_strap_table(60, 110, 110, 109),
            chest_strap_table(662, 100),
            chest_strap_table(1263, 100),
        ),
        [
            (0, 662, 2, 3, 2, 150, 0, 40, 0),
            (1263, 1263, 1, 0, 0, 100, 1263, None, None),
        ],
    ),
}

STREAMING_CASES = {
    live_wristband.stream_second_medians: Case(
        channel("Hr", (0, 40), (0, 40), (0.5, 50), (0.7, 200), (0.999, 39), (1, 201)),
        [("Hr", 0, 5, 45), ("Hr", 1, 1, None)],
    ),
    live_wristband.stream_activity_minutes: Case(
        study(
            wristband_table(0, 0, 0, ax=384.0),
            wristband_table(59, ax=0.0),
            wristband_table(59, ax=-0.0),
            wristband_table(60, ax=None),
        ),
        [(0, 2, 2880, 3)],
    ),
    live_heart_rates.stream_fused_heart_rates: Case(
        study(
            watch((0, 40), (0.999, 50), (1, 39)),
            tracker_table((0, 200)),
            ecg((0, 70), (0, 70), (0, 90)),
        ),
        [(0, 45, 200, 70), (1, None, None, None)],
    ),
    live_heart_rates.stream_watch_reference_pairs: Case(
        study(
            watch((55, 70), (55, 70), (54.999, 71), (64, 72), (64.001, 73)),
            ecg((59, 60), (60, 61), (60, 61)),
        ),
        [
            (54.999, 59, 11),
            (55, 59, 10),
            (55, 60, 9),
            (64, 59, 12),
            (64, 60, 11),
            (64.001, 60, 12),
        ],
        columns=("watch_ts", "ecg_ts", "error_bpm"),
    ),
}
