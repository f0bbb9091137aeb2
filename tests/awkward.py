"""Generate a small synthetic dataset with many ties, edge cases and corrupt values.

Reports for a few lines, stops and vehicles are clustered around edge-case timestamps. Time offsets
are sampled from the jobs' thresholds, plus or minus a microsecond, to cover both sides of every
boundary.
"""

import datetime as dt
import json
import random
from pathlib import Path

from tests.builders import make_message, make_record, make_report, write_data_dir

BASE_TIMESTAMPS = [
    dt.datetime(1970, 1, 1, tzinfo=dt.UTC),
    dt.datetime(2024, 3, 31, 1, tzinfo=dt.UTC),
    dt.datetime(2024, 4, 1, tzinfo=dt.UTC),
    dt.datetime(2024, 4, 11, tzinfo=dt.UTC),
]
TIME_OFFSETS_S = [
    0,
    0,
    0,
    10,
    31,
    61,
    121,
    181,
    181,
    300,
    301,
    600,
    601,
    900,
    1800,
    3600,
]
JITTER_US = [0, 0, 0, 0, 1, -1, 500_000]
LAGS_S = [0, 1, 2, 2, 30, 300, 599, 600, 600.000001, 5000, -0.000001]
DELAYS_S = [0, 0, 0, 0, 1, -1, 180, 181, -181, 600, 90_000, 2**31 - 1, -(2**31)]
STOPS = ["A", "B", "C", "D", "E", "F", "a", "A ", "", "Ž", "\U0001f68c", "Ａ", "G", "H"]
POINTS = [
    (15.5, 49.25),
    (179.9999, 0.0),
    (-179.9999, 0.0),
    (10.0, 89.9999),
    (-170.0, 89.9999),
]
BAD_TIMES = [
    None,
    "",
    "n/a",
    "2024",
    "08:00:00",
    "2024-13-45T25:61:00+01:00",
    "2024-04-01",
]
EXTREME_TIMES = [
    "0001-01-01T00:00:00+01:00",
    "1582-10-10T00:00:00Z",
    "9999-12-31T23:59:59-01:00",
]
BAD_POINTS = [
    None,
    [],
    ["15.5"],
    ["0", "0"],
    ["NaN", "1d"],
    ["181", "49"],
    ["1e999", "-0.0"],
]
BAD_VALUES = [
    None,
    b"",
    b"{}",
    b"null",
    b"gateway timeout",
    b'[{"type":"Feature"}]',
    b'{"type":"Feature"} {"type":"Feature"}',
    b'{"type":"Feature"},{"extra":1}',
    b'{"type":"Feature","geometry":{"type":"Po',
    b'{"type":"\xc3(","extra":1}',
    b'{"Type":null,"geometry":7,"properties":{"trip":{"cis":{"x":{"y":1}},"sequence_id":1.0}}}',
    b'{"properties":{"last_position":{"bearing":2147483648,"tracking":1,"delay":{"actual":"7"}}}}',
    b'{"properties":{"last_position":{"bearing":[1],"is_canceled":"true","speed":12},"trip":[]}}',
]


def write_edge_case_data_dir(data_dir: Path, seed: int = 1) -> str:
    """Write the dataset to ``data_dir``. The rows are deterministic for a given seed."""
    rng = random.Random(seed)
    return write_data_dir(
        data_dir,
        city_reports=_snapshot(rng, 2500),
        regional_reports=_snapshot(rng, 150),
        city_feed=_generate_feed(rng, 1500),
        regional_feed=_generate_feed(rng, 100),
        stop_groups=_make_stop_groups(),
        stop_files=_make_stop_files(),
    )


def _snapshot(rng: random.Random, size: int) -> list[dict]:
    rows = [
        make_report(record_id, *_generate_arrival(rng))
        for record_id in rng.sample(range(50_000), size)
    ]
    rows += [
        make_report(50_000, BASE_TIMESTAMPS[0], {}),
        *rng.choices(rows, k=size // 20),
    ]
    rng.shuffle(rows)
    return rows


def _generate_feed(rng: random.Random, size: int) -> list[dict]:
    arrivals = [_generate_arrival(rng) for _ in range(size)]
    arrivals += rng.choices(arrivals, k=size // 10)
    arrivals += [(rng.choice(BASE_TIMESTAMPS), value) for value in BAD_VALUES]
    record_ids = rng.sample(range(10_000), len(arrivals))
    return [
        make_record(record_id, *arrival)
        for record_id, arrival in zip(record_ids, arrivals, strict=True)
    ]


def _generate_arrival(rng: random.Random) -> tuple[dt.datetime, dict]:
    def maybe_corrupt(value: object, *edge_cases: object) -> object:
        return value if rng.random() < 0.93 else rng.choice(edge_cases or [None])

    def add_random_offset(timestamp: dt.datetime) -> dt.datetime:
        offset_s = rng.choice(TIME_OFFSETS_S) * rng.choice([1, -1])
        return timestamp + dt.timedelta(
            seconds=offset_s, microseconds=rng.choice(JITTER_US)
        )

    def fuzz_timestamp(timestamp: dt.datetime) -> object:
        naive = timestamp.replace(tzinfo=None)
        localized = timestamp.astimezone(
            dt.timezone(dt.timedelta(hours=rng.choice([2, -3.5])))
        )
        variants = [
            f"{naive.isoformat()}Z",
            naive.isoformat(" "),
            localized.isoformat(),
        ]
        return maybe_corrupt(rng.choice(variants), *BAD_TIMES, *EXTREME_TIMES)

    trip_start = rng.choice(BASE_TIMESTAMPS)
    observed_at = add_random_offset(add_random_offset(trip_start))
    sequence = rng.randrange(6)
    x, y = rng.choice(POINTS)
    body = make_message(
        bus_number=maybe_corrupt(
            rng.choice(["100", "100", "200"]), None, "", "unknown", "all"
        ),
        bus_registr_num=maybe_corrupt(rng.randrange(6)),
        bus=maybe_corrupt("bus", None, "unknown", "Bus"),
        operator=maybe_corrupt("North", None, "unknown", "all"),
        trip_id=maybe_corrupt(f"t{rng.randrange(40)}", None, ""),
        trip_start=fuzz_timestamp(trip_start),
        bus_state=maybe_corrupt(
            rng.choice(["at_stop"] * 2 + ["on_track"]), None, "AT_STOP", "at_stop "
        ),
        is_canceled=maybe_corrupt(False, None, True),
        delay=maybe_corrupt(rng.choice(DELAYS_S)),
        last_stop_id=maybe_corrupt(STOPS[sequence], None, *STOPS[6:]),
        last_sequence=maybe_corrupt(sequence, None, 2**31 - 1),
        next_stop_id=maybe_corrupt(
            STOPS[(sequence + 1) % 6], None, STOPS[sequence], *STOPS[6:]
        ),
        next_sequence=maybe_corrupt(sequence + 1),
        observed_at=fuzz_timestamp(observed_at),
        last_arrival=fuzz_timestamp(add_random_offset(observed_at)),
        last_departure=fuzz_timestamp(add_random_offset(observed_at)),
        next_arrival=fuzz_timestamp(add_random_offset(observed_at)),
        next_departure=fuzz_timestamp(add_random_offset(observed_at)),
        distance_km=maybe_corrupt(str(sequence / 2), None, "far", "1e300"),
        coordinates=maybe_corrupt(
            [str(x), str(round(y - rng.randrange(8) / 10_000, 4))], *BAD_POINTS
        ),
    )
    return observed_at + dt.timedelta(seconds=rng.choice(LAGS_S)), body


def _make_stop_groups() -> list[dict]:
    group_specs = {
        5: ("Square", [["A", "B"], ["C"], None, [], [None, "D"]]),
        3: (None, [["A"], ["E"], ["E"]]),
        9: ("Square", [["F", "a"], [""], ["Ž"], ["retired"]]),
        7: ("Closed", []),
    }
    groups = [
        {
            "group_no": group_no,
            "full_name": name,
            "stops": [{"gtfs_ids": ids} for ids in stops],
        }
        for group_no, (name, stops) in group_specs.items()
    ]
    return [
        *groups,
        {"group_no": 1},
        {"group_no": 2, "full_name": "Hole", "stops": [None]},
    ]


def _make_stop_files() -> list[dict]:
    groups = [
        {
            "fullName": "Square",
            "stops": [{"gtfsIds": ["A", "B"]}, {"gtfsIds": ["C"]}, None, {}],
        },
        {
            "fullName": "Náměstí",
            "stops": [{"gtfsIds": ["A"]}, {"gtfsIds": ["new"]}],
            "zone": 1,
        },
        {
            "fullName": None,
            "stops": [{"gtfsIds": ["E"]}, {"gtfsIds": ["F"]}, {"gtfsIds": [None]}],
        },
        {"fullName": "Closed", "stops": None},
        None,
    ]
    valid_json = json.dumps({"stopGroups": groups}, indent=2, ensure_ascii=False)
    contents = {
        "whole": valid_json,
        "twin": valid_json,
        "cut": valid_json[:-3],
        "trailing": valid_json + " x",
        "listed": f"[{valid_json}]",
        "none": '{"stopGroups": []}',
        "other": '{"stopGroups": {"fullName": "Square"}}',
        "mixed": '{"stopGroups": [7, {"fullName": "Mill", "stops": ["x", {"gtfsIds": [12]}]}]}',
        "empty": "",
    }
    return [
        {"file_name": f"{name}.json", "content": text}
        for name, text in contents.items()
    ]
