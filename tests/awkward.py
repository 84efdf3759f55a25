"""Edge-case test data. All rows, including the malformed lines, are synthetic.

Timestamps cluster around two midnights: one is also a month boundary, and one a window block
boundary. Values are sampled from short lists, so ties, duplicates and hot keys are frequent.
"""

import json
from datetime import timedelta
from random import Random

from minutegauge.schemas import STORED_METRICS
from tests.building import at, event, make_event_line, make_file_rows

MIDNIGHT_OFFSETS = (12 * 60, 36 * 60)

SERVICES = ["hot"] * 5 + [
    " HOT ",
    "warm",
    "warm",
    "Käse",
    'a,"b"',
    "\t",
    "two\nlines",
    "all",
]
USERS = ["Probe"] * 4 + ["probe", " Ann ", "Bo", "Cy", 'x,"y"\r\nz', "\t", " ", None]
LATENCIES = [
    "0",
    "10",
    "10",
    "11",
    "12.9",
    "900",
    "1e3",
    " 7 ",
    "+8",
    "-0.5",
    "2147483647",
]
INVALID_LATENCIES = [
    "-1",
    "2147483648",
    "1e999",
    "NaN",
    "Infinity",
    "5d",
    "5f",
    "0x1p3",
    "",
    " ",
    None,
]
STATUSES = ["200"] * 5 + [
    "299",
    "300",
    "199",
    "100",
    "408",
    "500",
    "504",
    "999",
    "200.9",
    "7000",
]
INVALID_STATUSES = ["99.9", "-200", "OK", "", None]
EDGE_CASE_TIMESTAMPS = [
    "2024-02-29",
    "2024-02-29 00:00:00",
    "\t2024-02-29T05:45:00+05:45 ",
    "2024-02-28T23:30:00-00:30",
    "2024-02-28T23:59:59.999999Z",
    "1969-12-31T23:59:30.5Z",
    "1970-01-01T00:00:00Z",
    "2031-07-04T10:00:00Z",
    "1582-10-10T00:00:00Z",
    "9999-12-30T23:59:59Z",
    "2024-02-30T00:00:00Z",
    "2024-02-28T24:00:00Z",
    "28/02/2024 10:00",
    "1709121600",
    "86400",
    "10:15:00",
    "",
    None,
]
TIME_BOUNDS = [
    None,
    "",
    "2024-02-29",
    "20240229",
    "2024-02-28T23:58Z",
    "2024-02-28 23:58:00.000001",
    " 2024-02-29T05:47:00+05:45 ",
    "20240228T190300-0500",
    "0001-01-01T00:00:00Z",
    "9999-12-31T23:59:59Z",
    " ",
    "2024-02-30",
    "soon",
]
EDGE_CASE_LINES = [
    "",
    " \t",
    "{}",
    "[]",
    "[{}, {}]",
    "[{}, null]",
    "[{}, 1]",
    "[[{}]]",
    f"[{make_event_line()}, {make_event_line()}, 1]",
    f"[{make_event_line()}, null]",
    f"[{make_event_line()}, {make_event_line()[:-9]}",
    make_event_line()[:-2] + "\\q}",
    "null",
    "12",
    '"text"',
    '{"event_id": "cut',
    '{"event_id": }',
    'plain, "quoted" text',
    '{"Service": "case", "Zone": {}, "nothing": null, "a.b": 1, "ratio": 2}',
    '{"ratio": 2.0, "mixed": 1, "Zone": {}}',
    '{"mixed": [1]}',
    ' {"": 1, "event_id": "padded"}\r',
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    raw_events = [
        _make_raw_event(rng) for _ in range(900)
    ] + _make_healthy_service_events()
    return {
        "raw_events": raw_events + rng.choices(raw_events, k=60) + raw_events[:1] * 40,
        "backfill_events": [
            _make_correction(rng, rng.choice(raw_events)) for _ in range(300)
        ],
        "event_lines": _make_event_lines(),
        "versioned_lines": _make_versioned_lines(),
        "stored_metrics": [_make_stored_metrics_row(rng) for _ in range(400)] + [{}],
        "lookup_requests": _make_lookup_requests(),
        "incidents": _make_incidents(),
    }


def _make_raw_event(rng: Random) -> dict:
    offset = rng.choice([rng.randrange(-16, 16) / 2, rng.randrange(-12, 12) * 30])
    minutes = rng.choice(MIDNIGHT_OFFSETS) + offset
    lag_seconds = rng.choice(
        [0, 0, 1, 30, 600, 600.000001, 630, 660, -60, -7200, 90_000]
    )
    row = event(
        minutes,
        event_id=rng.choice(
            ["hot-id", f"ID-{rng.randrange(300)} ", f"id-{rng.random()}"]
        ),
        service=rng.choice(SERVICES),
        event_type=rng.choice(["call", "Call ", "other"]),
        latency_ms=rng.choice(LATENCIES * 2 + INVALID_LATENCIES),
        status_code=rng.choice(STATUSES + INVALID_STATUSES),
        user_id=rng.choice(USERS),
        extracted_ts=at(minutes) + timedelta(seconds=lag_seconds),
    )
    if rng.random() < 0.1:
        row["timestamp"] = rng.choice(EDGE_CASE_TIMESTAMPS)
    for name in ("event_id", "service", "event_type"):
        if rng.random() < 0.03:
            row[name] = rng.choice([None, "", "  "])
    return row


def _make_healthy_service_events() -> list[dict]:
    """Build events for an error-free service, with gaps below, at and just above 30 minutes."""
    offsets = [0, 15, 45, 76, 108, 138 + 1e-6, 168.5]
    return [
        event(MIDNIGHT_OFFSETS[0] + m, service="steady", user_id="Di", latency_ms=None)
        for m in offsets
    ]


def _make_correction(rng: Random, original: dict) -> dict:
    overrides = rng.choice(
        [
            {},
            {"latency_ms": None},
            {"status_code": "503"},
            {"service": "moved"},
            _make_raw_event(rng),
        ]
    )
    return {**original, **overrides, "extracted_ts": at(5000 + rng.randrange(2))}


def _make_event_lines() -> list[dict]:
    mixed_type_lines = [
        make_event_line(latency_ms="7"),
        make_event_line(status_code=200.0),
        make_event_line(latency_ms=2**31),
        make_event_line(latency_ms=-(2**31), user_id=""),
        make_event_line(latency_ms=True, user_id=17),
        make_event_line(service=' A,"b"\t', user_id="x\ny", zone="île"),
        f"[{make_event_line(1)}, {make_event_line(1, status_code='500')}]",
    ]
    return [
        *make_file_rows("odd.jsonl", EDGE_CASE_LINES * 2),
        *make_file_rows("typed.jsonl", mixed_type_lines * 2, at(MIDNIGHT_OFFSETS[0])),
        *make_file_rows("blank.jsonl", ["", "  "], at(-5000)),
    ]


def _make_versioned_lines() -> list[dict]:
    v1_record = {
        "id": " A1",
        "svc": "Old",
        "kind": "call",
        "status": 200,
        "user": 5,
        "zone": "unseen",
    }
    v1_lines = [
        json.dumps(
            {
                **v1_record,
                "schema_version": version,
                "epoch_ms": epoch_ms,
                "latency_us": latency,
            }
        )
        for version in (1, "1")
        for epoch_ms in (
            0,
            -1,
            1709121659999,
            "1709121600000",
            1.5,
            253402300800000,
            10**18,
            None,
        )
        for latency in (1999, -999, -1000, "2500", "slow", 2**31 * 1000, None)
    ]
    newer_schema_lines = [
        make_event_line(schema_version=version, zone=zone, attempt=attempt)
        for version in (None, 2, 3, "3", 4, 2.5, "", True)
        for zone, attempt in (
            ("A", 2),
            ("a", "3"),
            ("", 2.0),
            (None, 2**31),
            (" a", -1),
        )
    ]
    return make_file_rows(
        "versions.jsonl", v1_lines + newer_schema_lines + EDGE_CASE_LINES
    )


def _make_stored_metrics_row(rng: Random) -> dict:
    minute = str(at(MIDNIGHT_OFFSETS[0] + rng.randrange(-20, 20)))
    valid_values = [
        minute,
        rng.choice(["hot", "HOT", "warm", "Käse"]),
        "4",
        "2.675",
        "2",
        "0.5",
    ]
    edge_cases = [
        EDGE_CASE_TIMESTAMPS,
        [" hot", "", " ", None, 'a,"b"', "two\nlines"],
        ["+4", " 4 ", "4.0", "0", "-1", "1", "9223372036854775808", "", None],
        [
            "0.125",
            "0.025",
            "0.005",
            "-1",
            "inf",
            "-Infinity",
            "nan",
            "5d",
            "1e20",
            " ",
            "",
            None,
        ],
        ["0", "5", "-1", "2.0", "x", None],
        ["0", "1", "5e-1", "0.00125", "1.5", "NaN", "4%", "", None],
    ]
    values = [
        rng.choice(cases) if rng.random() < 0.15 else valid
        for valid, cases in zip(valid_values, edge_cases)
    ]
    return dict(zip(STORED_METRICS.names, values))


def _make_lookup_requests() -> list[dict]:
    requests = [
        (service, from_ts, to_ts)
        for service in (None, "Hot")
        for from_ts in TIME_BOUNDS
        for to_ts in TIME_BOUNDS
    ]
    requests += [
        (service, None, None) for service in ("", " ", " hot", "KÄSE", "nobody")
    ]
    return [
        {
            "request_id": -n,
            "requested_at": at(),
            "service": service,
            "from_ts": from_ts,
            "to_ts": to_ts,
        }
        for n, (service, from_ts, to_ts) in enumerate(requests)
    ]


def _make_incidents() -> list[dict]:
    start = at(MIDNIGHT_OFFSETS[0] - 3)
    end = at(MIDNIGHT_OFFSETS[0] + 2.5)
    incidents = [
        (" Hot", start, end),
        ("hot", start, end),
        ("hot", at(-(10**8)), at(10**8)),
        ("warm", end, start),
        ("warm", start, start),
        ("warm", start, None),
        ("warm", None, end),
        (None, start, end),
        ("nobody", start, end),
    ]
    return [
        {
            "incident_id": -n,
            "service": service,
            "started_at": started_at,
            "ended_at": ended_at,
        }
        for n, (service, started_at, ended_at) in enumerate(incidents)
    ]
