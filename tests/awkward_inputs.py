"""Small random input tables with a high density of edge cases.

All data is synthetic, including the deliberately malformed log lines.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import (
    parse_timestamp,
    make_log_line,
    to_epoch_micros,
    make_event_param,
)

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_DAY = 1440 * _MICROS_PER_MINUTE

MAPPING = [
    (
        "Jobs(Core)/Submitted_min",
        "submit_rate",
        "fact_jobs",
        "submit_rate_avg",
        "avg(submit_rate)",
    ),
    (
        "Jobs(Core)/Submitted_min",
        "submit_rate",
        "fact_jobs",
        "submit_rate_avg",
        "avg(submit_rate)",
    ),
    ("Jobs(Core)/Running Jobs", "running_jobs", "fact_jobs", "NULL", "NULL"),
    (
        "Jobs(Core)/Active Jobs",
        "running_jobs",
        "fact_jobs",
        "waiting_seen",
        "sum(waiting_jobs)",
    ),
    (
        "Jobs(Core)/Waiting_Jobs",
        "waiting_jobs",
        "fact_jobs",
        "waiting_jobs_max",
        "max(waiting_jobs)",
    ),
    (
        "Jobs(Core)/Waiting Jobs",
        "waiting_jobs",
        "fact_jobs",
        "waiting_jobs_max",
        "min(waiting_jobs)",
    ),
    (
        "Jobs(Core)/Total Finished",
        "finished_total",
        "fact_jobs",
        "unknown_operand",
        "finished_total - nothing",
    ),
    (
        "Jobs(Core)/Total Failed",
        "failed_total",
        "fact_jobs",
        "failed_share",
        "failed_total / finished_total",
    ),
    (None, "never_logged", "fact_jobs", "never_logged_avg", "avg(never_logged)"),
    (
        "Users(Tier_1)/Open Sessions",
        "open_sessions",
        "fact_users",
        "fleet_sessions",
        "sum(open_sessions) over ()",
    ),
    (
        "Jobs(Core)/Submitted_min",
        "request_rate",
        "fact_users",
        "fleet_low",
        "min(open_sessions) over ()",
    ),
    ("Users(Tier.1)/Open Sessions", "dotted", "fact_users", "broken", "max(dotted"),
    ("Machine/% CPU", "cpu_pct", "fact_machine", "cpu_pct_avg", "avg(cpu_pct)"),
    (
        "Machine/Disk Free",
        "disk_free_mb",
        "fact_machine",
        "fleet_disk",
        "avg(disk_free_mb) over ()",
    ),
    ("Gehäuse/Wärme °C", "case `temp`.°C", "fact_machine", None, "avg(cpu_pct)"),
    ("Machine/% CPU", "cpu_pct", "../odd table", "CPU_PCT", "cpu_pct * cpu_pct"),
    ("Machine/Disk Free", "host_name", "host", "NULL", None),
    ("Machine/Disk Free", None, "fact_nameless", "NULL", None),
    ("Timer/Threads", "threads", None, "NULL", None),
]

_COUNTER_GENERATORS = {
    r"Jobs(Core)\Submitted/min": lambda rng, step: rng.randint(0, 40),
    r"Jobs(Core)\Running Jobs": lambda rng, step: 3,
    r"Jobs(Core)\Waiting Jobs": lambda rng, step: rng.choice([0, 1, 2] * 15 + [500]),
    r"Jobs(Core)\Total Finished": lambda rng, step: step % 37 * 5,
    r"Jobs(Core)\Total Failed": lambda rng, step: step % 37 // 4,
    r"Users(Tier.1)\Open Sessions": lambda rng, step: rng.randint(0, 9),
    r"Machine\% CPU": lambda rng, step: rng.choice(
        [79.999, 80, 80, 85.5, 91, 99, 100, 12.25]
    ),
    r"Machine\Disk Free": lambda rng, step: 1_000_000 - step + rng.randint(0, 2),
    r"Gehäuse\Wärme °C": lambda rng, step: 0.1,
    r"Timer\Threads": lambda rng, step: "n/a",
}
_EDGE_CASE_CELLS = ["", " ", " 7 ", "+5", "-0", "5.", ".5", "1e2", "1E-2"]
_EDGE_CASE_CELLS += ["1e999", "NaN", "Infinity", "0x1F", "7d", "1,5", "٣"]
_EDGE_CASE_TIMESTAMPS = [
    "02/30/2021 10:00:00",
    "03/01/2021 24:00:00",
    "3/1/2021 10:00:00",
    "03/01/2021 10:00",
]
_EDGE_CASE_TIMESTAMPS += ["03/14/2021 02:30:xx"]


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    files, lines = _generate_logs(rng)
    return {
        "game_payments": _with_duplicates(
            rng, [_generate_payment(rng) for _ in range(600)]
        ),
        "paid_users": _with_duplicates(
            rng, [_generate_paid_user(rng) for _ in range(70)]
        ),
        "web_events": _with_duplicates(
            rng, [_generate_event(rng) for _ in range(2500)]
        ),
        "counter_files": files,
        "counter_lines": lines,
        "etl_fields": MAPPING,
    }


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_payment(rng: Random) -> tuple:
    month = rng.choice([0, 1, 2, 3, 9, 10, 11, 12, 13, 14, 17, 18, 19, 20, 21, 22, 23])
    start, end = [
        datetime(2020 + offset // 12, offset % 12 + 1, 1)
        for offset in (month, month + 1)
    ]
    paid_at = rng.choice(
        [start, start + timedelta(days=13, hours=2.5), end - timedelta(microseconds=1)]
    )
    amount = rng.choice(
        [None, "0", "-4.99", "4.99", "4.99", "4.99", "9.98", "1000", "2500.50"]
    )
    return (
        rng.choice([7, rng.randrange(400), rng.randrange(400)]),
        rng.choice([None, 1, 1, *rng.sample(range(90), 5)]),
        paid_at,
        amount and Decimal(amount),
        paid_at + timedelta(days=rng.choice([0, 0, 0, 1, 70, 400])),
    )


def _generate_paid_user(rng: Random) -> tuple:
    return (
        rng.choice([None, 1, *rng.sample(range(100), 6)]),
        rng.choice([None, "Alpha", "alpha", "Île, d'Or"]),
        rng.choice([None, "", "en", "EN", "en "]),
        rng.choice([None, True, False]),
    )


def _generate_event(rng: Random) -> tuple:
    visitor_id = rng.choice(
        [None, "", "23.4", "3.4", "9.9", "9.9", "9.9", *[f"{rng.randrange(60)}.1"] * 4]
    )
    day = rng.choice(
        [
            "2020-12-31",
            "2021-03-13",
            "2021-04-12",
            "2021-05-13",
            "2021-11-26",
            "2021-12-31",
        ]
    )
    event_micros = (
        to_epoch_micros(f"{day} 23:00")
        + rng.choice([0, 10, 30, 60, 90, 121, 210]) * _MICROS_PER_MINUTE
        + rng.choice([0, 0, 1])
    )
    shard = f"{parse_timestamp('1970-01-01') + timedelta(days=event_micros // _MICROS_PER_DAY + rng.choice([0, 0, 0, 1, 3])):%Y%m%d}"
    path = rng.choice(
        [
            "",
            "?q=1",
            "a",
            "a?x=/y",
            "a#top",
            "A",
            "é/𝒳",
            "ｚ",
            *[f"p/{rng.randrange(25)}"] * 5,
        ]
    )
    params = [
        make_event_param(
            "ga_session_id",
            rng.choice(
                [1, 1, 1, 12, 12, 12.9, -0.5, "1", 2**62 + 1, 2.0**63, float("nan")]
            ),
        ),
        make_event_param(
            "page_location",
            rng.choice(["https://h/"] * 6 + ["http://h/", "ftp://h/", " https://h/"])
            + path,
        ),
        make_event_param(
            "campaign",
            rng.choice(
                [None, None, None, None, "", "sale", "Sale", f"c{rng.randrange(9)}"]
            ),
        ),
        make_event_param("session_engaged", rng.choice([None, 0, 1, 1.0, "1", -1])),
        make_event_param(
            "engagement_time_msec",
            rng.choice([None, None, 0, 5, 700, 3.0, 10**9 + rng.randrange(3)]),
        ),
        rng.choice(
            [
                make_event_param(None, 1),
                make_event_param("Campaign", "x"),
                make_event_param("campaign", "late"),
            ]
            + [None] * 5
        ),
        {
            "key": "value",
            "value": rng.choice(
                [{}, {"string_value": "", "int_value": 1}, {"float_value": 0.5}]
            ),
        },
    ]
    params = [param for param in params if rng.random() < 0.93]
    rng.shuffle(params)
    traffic_source = {
        "source": rng.choice([None, "s", "s", "S"]),
        "medium": rng.choice([None, "", "cpc", "cpc", "buy"]),
    }
    event_names = [
        "session_start",
        "session_start",
        "page_view",
        "page_view",
        "page_view",
        "add_to_cart",
        "begin_checkout",
    ]
    return (
        rng.choice([shard] * 30 + ["intraday_20220112"]),
        event_micros,
        rng.choice([*event_names, *event_names, "purchase", "Purchase"]),
        visitor_id,
        rng.choice([traffic_source] * 9 + [None]),
        rng.choice([params] * 20 + [None, []]),
        rng.choice([None, "mobile", "desktop"]),
    )


def _generate_logs(rng: Random) -> tuple[list[tuple], list[tuple]]:
    # A record whose only invalid cell is the CPU value, followed by a valid record for the same minute.
    same_minute_log = [("banner", r"Machine\% CPU", r"Machine\Disk Free")]
    same_minute_log += [("02/28/2021 09:00:01", " ", 5), ("02/28/2021 09:00:31", 9, 5)]
    files = [(60, "counters.csv", "h2", parse_timestamp("2021-02-28 10:00"))]
    lines = [
        (60, line_no, make_log_line(*cells))
        for line_no, cells in enumerate(same_minute_log, 1)
    ]
    for file_id in rng.sample(range(-3, 60), 44):
        landed_at = parse_timestamp("2021-02-28 23:00") + timedelta(
            hours=rng.choice([-9, -2, 0, 1, 1, 30])
        )
        if rng.random() < 0.95:
            files.append(
                (
                    file_id,
                    "counters.csv",
                    rng.choice([None, "h1 ", "h1 ", "h1 ", "h1"]),
                    landed_at,
                )
            )
        raw_lines = _generate_log_lines(rng)[: rng.choice([0, 1] + [1000] * 12)]
        lines += [
            (file_id, line_no, text)
            for line_no, text in enumerate(raw_lines, 1)
            if rng.random() < 0.96
        ]
    rng.shuffle(lines)
    return files, lines


def _generate_log_lines(rng: Random) -> list[str]:
    counters = [
        (name, generator)
        for name, generator in _COUNTER_GENERATORS.items()
        if rng.random() < 0.88
    ]
    counters += rng.choice(
        [[]] * 9 + [[(r"Jobs(Core)\Active Jobs", lambda rng, step: 4)]]
    )
    counters = rng.choice([counters] * 14 + [counters[-1:], []])
    rng.shuffle(counters)
    server_prefix = rng.choice(["\\\\S.1\\", "\\\\S.1\\", "\\\\S.1\\", "\\\\s 2\\", ""])
    lines = [
        make_log_line("(CSV 1.0)", *[server_prefix + name for name, _ in counters])
    ]
    timestamp = parse_timestamp("2021-02-28 10:00") + timedelta(
        minutes=rng.choice([0, 1, 305, 610, 611, 800, 1221, 4000])
    )
    interval_seconds = rng.choice([40, 60, 300, 300, 900])
    for step in range(rng.randint(20, 70)):
        timestamp += timedelta(
            seconds=rng.choice([interval_seconds] * 20 + [0, -600, 16 * 60])
        )
        cells = [
            (
                rng.choice(_EDGE_CASE_TIMESTAMPS)
                if rng.random() < 0.03
                else f"{timestamp:%m/%d/%Y %H:%M:%S}.000"
            )
        ]
        cells += [
            (
                rng.choice(_EDGE_CASE_CELLS)
                if rng.random() < 0.02
                else generator(rng, step)
            )
            for _, generator in counters
        ]
        lines.append(
            rng.choice(
                [make_log_line(*cells)] * 40
                + [make_log_line(*cells[:-1]), "", lines[0], lines[-1]]
            )
        )
    return lines
