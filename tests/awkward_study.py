"""A small study of edge cases for the tests. All subjects, readings and malformed strings are synthetic."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

from tests.support import UNIX_EPOCH, add_seconds, epoch_seconds

NAN, INF = math.nan, math.inf

# The rest phase starts just before the hour, so runs and windows cross the jobs' time block boundaries. The visits
# span New York's DST gap, Berlin's DST overlap, and midnight. Subject10 has two visits.
VISITS = [
    ("Subject01", datetime(2024, 3, 10, 1, 58, 30)),
    ("Subject10", datetime(2024, 10, 26, 22, 58, 30)),
    ("Subject10", datetime(2024, 10, 30, 22, 59, 10)),
    ("Subject100", datetime(2024, 6, 1, 9, 58, 30)),
]
SLEEP_STARTS = 2100
EXERCISE_STARTS = 7140
VISIT_ENDS = 8400

INVALID_EPOCHS = [None, NAN, INF, -5.0, 4102444800.0, 1e300]
INVALID_DATETIME_STRINGS = [
    (None, "1:2:3"),
    ("", ""),
    ("2024-02-30", "10:00:00"),
    ("2024-01-01", "24:00:00"),
    ("2024-01-01", "10:00:60"),
    ("2024-01-01", "10:00"),
    (" 2024-01-01", "10:00:00"),
    ("2024-01-01", "10:00:00\n"),
    ("2024-01-01", "10:00:00Z"),
    ("1969-12-31", "23:59:59"),
    ("2100-01-01", "0:0:0"),
    ("24-01-01", "10:00:00"),
]


def true_bpm(second):
    if second < EXERCISE_STARTS:
        return 72 if second < SLEEP_STARTS else 58
    return 155 if second < EXERCISE_STARTS + 600 else 100


def _format_date(dt):
    return f"{dt.year}-{dt.month}-{dt.day}"


def _format_value(value):
    return "" if value is None else str(value)


class _VisitGenerator:
    def __init__(self, tables, subject, start, seed):
        self.tables = tables
        self.subject = subject
        self.start = start
        self.rng = random.Random(seed)
        self.origin = epoch_seconds(start) + 0.123456

    def add(self, table, path, *values):
        row = (
            self.subject,
            f"{self.subject}_{_format_date(self.start)}/{path}",
            *values,
        )
        self.tables[table] += [row] * (
            2 if self.rng.random() < 0.03 and not table.endswith("_files") else 1
        )

    def rate(self, second):
        if 3600 < second < 3900:
            return 61.0
        if self.rng.random() < 0.04:
            return self.rng.choice(
                [None, NAN, INF, 0.0, 39.9, 40.0, 200.0, 200.1, 255.0, 130.0]
            )
        return float(true_bpm(second) + self.rng.randint(-3, 3))

    def accelerometer(self):
        for minute in range(VISIT_ENDS // 60):
            amplitude = {72: 8, 58: 1, 155: 90, 100: 40}[true_bpm(minute * 60)] * (
                30 if minute in (60, 61, 90) else 1
            )
            for sample in range(0 if minute in (70, 71, 72) else 24):
                axes = [
                    float(baseline + self.rng.randint(-amplitude, amplitude))
                    for baseline in (20, -60, 110)
                ]
                if self.rng.random() < 0.02:
                    axes[self.rng.randrange(3)] = self.rng.choice([None, NAN, -INF])
                ts = self.origin + minute * 60 + min(sample, 21) / 32
                path = f"Empatica/subject_{1 + minute // 120}_Acc.csv"
                self.add("empatica_acc", path, ts, ts - 1.5 - minute * 0.002, *axes)
        for ts in INVALID_EPOCHS:
            self.add(
                "empatica_acc",
                "Empatica/subject_1_Acc.csv",
                ts,
                self.origin,
                1.0,
                2.0,
                3.0,
            )

    def channel(self, name, second, reading, suffix=""):
        ts = self.origin + second
        self.add(
            "empatica_channels",
            f"Empatica/subject_1_{name}{suffix}.csv",
            name,
            ts,
            ts - 1.5,
            reading,
        )

    def channels(self):
        for sample in range(64 * 18):
            self.channel(
                "Bvp",
                80 + sample / 64,
                round(50 * math.sin(2 * math.pi * 1.2 * sample / 64), 1),
            )
        second = 0
        while second < 200:
            interval = (
                round(
                    64
                    * (
                        0.8
                        + 0.06 * math.sin(2 * math.pi * 0.25 * second)
                        + self.rng.gauss(0, 0.02)
                    )
                )
                / 64
            )
            second += interval
            self.channel(
                "Ibi",
                second,
                (
                    interval
                    if self.rng.random() < 0.96
                    else self.rng.choice([0.0, NAN, 1.7])
                ),
            )
            self.channel("Hr", second, self.rate(second))
        for sample in range(200):
            self.channel("Gsr", 65 + sample / 4, round(1 + 0.02 * (sample % 23), 3))
        for minute in range(2, 70):
            is_off_wrist = 57 <= minute <= 66 and minute != 63
            self.channel("Gsr", minute * 60, 0.01 if is_off_wrist else 1.0)
            self.channel(
                "Tmp",
                minute * 60,
                None if minute == 58 else 25.0 + minute / 100 if is_off_wrist else 33.0,
            )
        for name, second, reading in [
            ("Tag", 120, 1.0),
            ("Tag", 120, None),
            ("Tag", 8000, 1.0),
            ("hr", 5, 70.0),
        ]:
            self.channel(name, second, reading)
        for ts in INVALID_EPOCHS:
            self.add(
                "empatica_channels", "Empatica/subject_1_Hr.csv", "Hr", ts, None, 70.0
            )
        for suffix, missing_value in [
            ("", NAN),
            (" (copy)", NAN),
            (" (copy 2)", NAN),
            (" (edited)", None),
        ]:
            path = f"{self.subject}_{_format_date(self.start)}/Empatica/subject_1_Batt{suffix}.csv"
            rows = [
                (self.origin, 0.9),
                (self.origin + 60, missing_value),
                (self.origin + 0.8765439, 0.8),
            ]
            self.tables["empatica_channels"] += [
                (self.subject, path, "Batt", t, None, value) for t, value in rows
            ]

    def bed_sensor(self):
        fields = [
            "timestamp_from_machine",
            "HR",
            "RR",
            "act",
            "quality",
            '"state, raw"',
        ]
        self.rng.shuffle(fields)
        lines = [",".join([*fields, "HR"])]
        for second in range(SLEEP_STARTS - 100, EXERCISE_STARTS + 500, 16):
            record = {
                "timestamp_from_machine": (
                    f"{self.origin + second:.3f}" if second % 400 else "later"
                ),
                "HR": _format_value(self.rate(second)),
                "RR": self.rng.choice(["14.5", '"13"', "NaN", "1.5e1", "12f", ""]),
                "act": str(self.rng.randrange(50)),
                "quality": "95",
                '"state, raw"': '"in ""bed"", calm"',
            }
            lines.append(",".join([*(record[field] for field in fields), "99"]))
        lines[5:5] = ["", " \t"]
        self.add(
            "emfit_files",
            "EmfitQS/subject_bed.csv",
            self.rng.choice(["\n", "\r\n"]).join(lines) + "\n17",
        )
        for name, text in [
            ("empty", ""),
            ("blank", ""),
            ("header", "timestamp_from_machine\n"),
            ("old", "HR,RR\n60,14"),
        ]:
            self.add("emfit_files", f"EmfitQS/subject_{name}", text)

    def chest_strap(self):
        def build_csv(offset, num_samples, date=None):
            start = add_seconds(self.start, offset)
            preamble = f'"Doe, J",{start:%H:%M:%S},{date or f"{start.day}-{start.month}-{start.year}"},"RUN ""A"""'
            body = [
                f"00:00:00,{_format_value(self.rate(offset + sample))}"
                for sample in range(num_samples)
            ]
            return "\r\n".join(
                [
                    "",
                    "Name,Start time,Date,Sport",
                    preamble,
                    "  ",
                    "Time,HR (bpm)",
                    *body,
                    "",
                ]
            )

        full_recording = build_csv(EXERCISE_STARTS, 900)
        files = {
            "run": full_recording,
            "run (copy)": full_recording,
            "restart": build_csv(EXERCISE_STARTS + 860, 200) + "00:0",
            "empty": build_csv(0, 0),
            "undated": build_csv(0, 5, "00-00-0000"),
            "year_first": build_csv(0, 5, "2024-01-02"),
            "nothing": "",
        }
        for name, content in files.items():
            self.add("polar_files", f"PolarH10/subject_{name}.csv", content)

    def watches(self):
        for second in range(0, VISIT_ENDS, 12):
            millis = int(
                epoch_seconds(self.start) + second + 4
            ) * 1000 + self.rng.choice([0, 999])
            self.add(
                "ticwatch_rows",
                f"Ticwatch/subject_{1 + second // 5000}.csv",
                millis,
                self.rate(second),
            )
        for millis in (None, -1, 0, 40_000, 4102444800000):
            self.add("ticwatch_rows", "Ticwatch/subject_2.csv", millis, 70.0)
        for second in (
            second for second in range(0, VISIT_ENDS, 10) if self.rng.random() < 0.8
        ):
            dt, level = (
                add_seconds(self.start, second),
                {72: 2, 58: 1, 155: 4, 100: 3}[true_bpm(second)],
            )
            flags = [float(code == level) for code in range(1, 5)]
            if self.rng.random() < 0.05:
                flags = self.rng.choice(
                    [[None] * 4, [0.0] * 4, [0.0, 1.0, 1.0, 0.0], [NAN, 0.0, INF, None]]
                )
            ts = f"{_format_date(dt)}_{dt.hour}:{dt.minute}:{dt.second}"
            self.add(
                "fitbit_rows", "Fitbit/subject_day.csv", ts, *flags, self.rate(second)
            )
        for export, seconds in [
            (1, range(0, VISIT_ENDS, 15)),
            (2, range(7000, 7600, 5)),
            (3, range(7500, 7700, 10)),
        ]:
            for second in seconds:
                dt = add_seconds(self.start, second)
                path = f"Apple Watch/subject_{export}.csv"
                self.add(
                    "applewatch_rows",
                    path,
                    _format_date(dt),
                    f"{dt:%H:%M:%S}",
                    self.rate(second),
                )
        for date, time in INVALID_DATETIME_STRINGS:
            ts = None if date is None else f"{date}_{time}"
            self.add(
                "fitbit_rows", "Fitbit/subject_day.csv", ts, 1.0, 0.0, 0.0, 0.0, 70.0
            )
            self.add("applewatch_rows", "Apple Watch/subject_1.csv", date, time, 70.0)

    def ecg(self):
        for suffix, step in [
            ("", 6),
            ("_raw", 200),
            ("_rest_biosppy", 200),
            ("_raw_checked", 600),
        ]:
            for second in range(0, EXERCISE_STARTS + 60, step):
                ts = f"{add_seconds(self.start, second):%Y-%m-%d %H:%M:%S}{self.rng.choice(['', '.999999', '.5.5'])}"
                self.add(
                    "ecg_rows",
                    f"All_Device_Preprocess/biosignalsplux{suffix}.csv",
                    ts,
                    self.rate(second),
                )
        for date, time in INVALID_DATETIME_STRINGS:
            ts = None if date is None else f"{date} {time}"
            self.add("ecg_rows", "All_Device_Preprocess/biosignalsplux.csv", ts, 70.0)


def _generate_live_feed(exported_rows):
    """Build a feed from every fifth exported sample, with late rows, duplicates, altered readings and outlier timestamps."""
    rng, rows = random.Random(0), []
    for subject, _, channel, ts, _, reading in exported_rows[::5]:
        event_time = (
            add_seconds(UNIX_EPOCH, int(ts))
            if ts is not None and 0 <= ts < 2e9
            else UNIX_EPOCH
        )
        for delay in rng.choice([[3], [3, 3], [8, 500], [30], [31], [-30], [-86_400]]):
            rows.append(
                (
                    subject,
                    channel,
                    ts,
                    reading if rng.random() < 0.9 else -0.0,
                    add_seconds(event_time, delay),
                )
            )
    return rows


def _generate_sleep_scores():
    rng = random.Random(0)
    stages = ["wake", "light", "light", "deep", "rem", "artefact", "REM", None]
    times = [
        (subject, add_seconds(start, second))
        for subject, start in VISITS
        for second in range(-60, VISIT_ENDS, 20)
    ]
    return [
        (subject, f"Scorer{rng.randint(1, 2)}", dt, rng.choice(stages))
        for subject, dt in times
    ]


def build_edge_case_tables():
    """Return the raw tables by name, each as a shuffled list of tuples."""
    tables = defaultdict(list)
    for seed, (subject, start) in enumerate(VISITS):
        visit = _VisitGenerator(tables, subject, start, seed)
        for generate_rows in (
            visit.accelerometer,
            visit.channels,
            visit.bed_sensor,
            visit.watches,
            visit.ecg,
        ):
            generate_rows()
        if subject != "Subject100":
            visit.chest_strap()

    # Subject02 has a single watch reading. Subject03's first export is late, has no parsable rows and supersedes the second.
    tables["ticwatch_rows"].append(
        ("Subject02", "Subject02_2024-1-1/Ticwatch/subject_1.csv", 1704103200000, None)
    )
    tables["applewatch_rows"] += [
        ("Subject03", "Subject03_2024-1-1/AppleWatch/subject_1.csv", None, None, 70.0),
        (
            "Subject03",
            "Subject03_2024-1-1/AppleWatch/subject_2.csv",
            "2024-1-1",
            "10:00:00",
            70.0,
        ),
    ]

    extra_paths = [
        "notes.txt",
        "backup/Subject01_x/Fitbit/subject.csv",
        "Subject7/Empatica/subject_Hr_Ibi.csv",
    ]
    extra_paths += [
        f"Subject04_x/{name}"
        for name in (
            "Fitbit/old/subject.csv",
            "PolarH10/subject.CSV",
            "Empatica/subject",
        )
    ]
    paths = (
        sorted(
            {
                row[1]
                for rows in tables.values()
                for row in rows
                if "subject_3" not in row[1]
            }
        )
        + extra_paths
    )
    late_prefixes = (
        "Subject03_2024-1-1/AppleWatch/subject_1",
        "Subject10_2024-10-26/Apple Watch/subject_1",
    )
    tables["export_files"] = [
        (
            index,
            path,
            index % 5 * 100,
            datetime(2024, 12, 1)
            + timedelta(days=8 if path.startswith(late_prefixes) else index % 2 * 7),
        )
        for index, path in enumerate(paths)
    ]
    tables["export_files"].append(
        (len(paths), "Subject03_2024-1-1/notes.txt", 1, datetime(2024, 12, 1))
    )
    tables["empatica_feed"] = _generate_live_feed(tables["empatica_channels"])
    tables["sleep_scores"] = _generate_sleep_scores()
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    return dict(tables)
