"""Small synthetic test datasets in which nearly every row is a tie, a duplicate or malformed.

Values are sampled from small pools so that keys collide and timestamps fall exactly on the
boundaries used by the queries. Corrupt messages and JSON lines are intentional.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tideledger.operators.messages import QUERY_NAMES
from tideledger.sources import datasets

DATA_SETS = (
    datasets.MESSAGES,
    datasets.DEVICES,
    datasets.PACKAGE_HISTORY,
    datasets.TRIPS,
    datasets.TRIP_LOG,
    datasets.TRIP_UPDATES,
    datasets.TRIP_FEED,
    datasets.DELETE_REQUESTS,
)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

BOUNDARY_TIME = datetime(2021, 11, 24, 9, 11, 8, tzinfo=timezone.utc)

_ABSENT = object()
_HOSTS = ["CLONE"] * 4 + [
    "A",
    "a",
    "B",
    " B",
    "É",
    "é",
    "\U0001d4b5",
    "～",
    "7",
    "Q1",
    "Q2",
]
_TIME_OFFSETS = [
    0,
    0,
    1,
    29,
    30,
    59,
    60,
    61,
    75,
    150,
    360,
    361,
    662,
    3600,
    65_536,
    200_000,
]
_TEXTS = [
    "x",
    "x",
    "y",
    "Y",
    " x ",
    "",
    "8",
    8,
    1.5,
    True,
    None,
    "{}",
    'q"',
    "a}b",
    "青",
    ["x"],
    {"k": ""},
]
_COUNTS = [
    "4",
    4,
    "007",
    "",
    "-1",
    2.5,
    " 4",
    "4\n",
    "9" * 10,
    "9" * 19,
    10**19,
    "٤",
    None,
]
_PACKAGES = ["base", "base", "lib", "Lib", "web", "db", "a:b", "tool", "é", "", None]
_VERSIONS = [
    "1.0",
    "1.00",
    "1.0-1",
    "1:0.9",
    "1.0~rc1",
    "1.10",
    "1.9a",
    "1.9+",
    "junk",
    "",
    None,
]
_COLLIDING_FIELDS = [
    "key",
    "value",
    "offset",
    "id",
    "pos",
    "Name",
    "NAME",
    "payload_name",
]
_COLLIDING_FIELDS += ["a.b", "a`b c", "_op", "_place", ""]
_PATHS = [
    "n/a",
    "n/a",
    "N/A",
    "0042",
    "a b ",
    "k=v",
    "50%25",
    "青/é",
    "default",
    "x}{*",
    "__x",
    "",
]
_UUIDS = (
    ["hot"] * 8 + [f"u{i}" for i in range(14)] + ["U1", " u1", "\U0001d4b5", "～", ""]
)
_COMMITS = [
    "20211101000000",
    "20211114235959",
    "20211115030000",
    "20211120000000",
    "20211124091107",
    "20211124091108",
    "20211124091109",
    "20211127094632",
    "20211127094633",
    "20211130120000",
]


def write_data_sets(folder, **rows_by_dataset):
    """Write every dataset to ``folder``. Datasets missing from ``rows_by_dataset`` are written empty."""
    for dataset in DATA_SETS:
        write_rows(
            dataset, rows_by_dataset.get(dataset.name, []), dataset.path(str(folder))
        )
    return str(folder)


def write_rows(dataset, rows, path):
    fields = [field.split() for field in dataset.columns.split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_random_data_sets(folder, seed):
    rng = random.Random(seed)
    return write_data_sets(
        folder,
        messages=_with_duplicates(rng, _generate_messages(rng)),
        devices=_generate_devices(rng),
        package_history=_with_duplicates(rng, _generate_package_history(rng)),
        trips=list(
            {
                (row["partitionpath"], row["uuid"]): row
                for row in _generate_trips(rng, 120)
            }.values()
        ),
        trip_log=_with_duplicates(rng, _generate_trip_log(rng)),
        trip_updates=_generate_trip_updates(rng),
        trip_feed=_generate_trip_feed(rng),
        delete_requests=_generate_delete_requests(rng),
    )


def make_message(offset, value, partition=0, arrival=BOUNDARY_TIME, key=None):
    """Build a row of the messages dataset. A dict ``value`` is serialized as JSON."""
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "t",
        "msg_timestamp": arrival,
        "msg_key": key and key.encode(),
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
    }


def make_snapshot_envelope(query_name, host, unix_time, *rows):
    """Build a message envelope in snapshot format."""
    return {
        "name": query_name,
        "hostIdentifier": host,
        "unixTime": unix_time,
        "snapshot": list(rows or [{}]),
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _usual_or_edge_case(rng, typical_value, *edge_cases):
    return typical_value if rng.random() < 0.88 else rng.choice(edge_cases)


def _drop_absent(record):
    return {name: value for name, value in record.items() if value is not _ABSENT}


def _random_unix_time(rng):
    return _usual_or_edge_case(
        rng,
        int(BOUNDARY_TIME.timestamp()) + rng.choice(_TIME_OFFSETS),
        0,
        5,
        9_999_999_999,
    )


def _serialize_with_noise(rng, record):
    text = json.dumps(
        record,
        ensure_ascii=rng.random() < 0.5,
        indent=_usual_or_edge_case(rng, None, 1),
    )
    malformed = [
        None,
        "",
        " ",
        "hello",
        "[]",
        "7",
        f"[{text}]",
        text[:-1],
        text[:40],
        text + "x",
        text + text,
    ]
    return _usual_or_edge_case(
        rng, text, f" {text}\n", text.replace("query", "\\u0071uery"), *malformed
    )


def _generate_payload_row(rng):
    text_fields = [
        "cpu_brand",
        "board_version",
        "cpu_microcode",
        "datetime",
        "local_timezone",
        "build",
        "arch",
    ]
    row = {
        **{name: rng.choice(_TEXTS) for name in text_fields},
        **{
            name: rng.choice(_COUNTS)
            for name in ("cpu_logical_cores", "physical_memory", "size")
        },
        "computer_name": _usual_or_edge_case(rng, "", *(f"m{i}" for i in range(25))),
        "hardware_serial": _usual_or_edge_case(
            rng, None, "", *(f"m{i}" for i in range(25))
        ),
        "timestamp": rng.choice(["t1", "t2", "T1", 5, "5", "", None]),
        "name": rng.choice(_PACKAGES),
        "version": rng.choice(_VERSIONS),
        "unix_time": rng.choice([1, 2, None]),
        "drift": rng.choice([1, 2.0]),
        "flag": rng.choice([True, None]),
        rng.choice(_COLLIDING_FIELDS): rng.choice(_TEXTS),
    }
    return _usual_or_edge_case(
        rng, {name: value for name, value in row.items() if rng.random() < 0.8}, {}
    )


def _generate_messages(rng):
    rows = []
    offsets = {0: 0, 1: 2**31 - 40, 5: 65_500}
    for _ in range(500):
        host = rng.choice(_HOSTS)
        unix_time = _random_unix_time(rng)
        snapshot = [
            _usual_or_edge_case(rng, _generate_payload_row(rng), None, 3, "{}", [{}])
            for _ in range(rng.randint(1, 3))
        ]
        envelope = {
            "name": _usual_or_edge_case(
                rng, rng.choice(QUERY_NAMES), _ABSENT, None, 1, QUERY_NAMES[0] + "0"
            ),
            "hostIdentifier": _usual_or_edge_case(rng, host, _ABSENT, None, "", 7),
            "unixTime": _usual_or_edge_case(
                rng,
                rng.choice([unix_time, str(unix_time)]),
                _ABSENT,
                -1,
                1.5,
                "1" * 11,
                "1\n",
            ),
            "columns": rng.choice(
                [
                    _generate_payload_row(rng),
                    _usual_or_edge_case(rng, _ABSENT, None, "", '{"a":1}', [{}]),
                ]
            ),
            "snapshot": _usual_or_edge_case(
                rng, snapshot, _ABSENT, [], {"name": "x"}, "[{}]"
            ),
            "note": _usual_or_edge_case(
                rng, _ABSENT, None, QUERY_NAMES[1], QUERY_NAMES[2].replace("_", "é")
            ),
            "Name": _usual_or_edge_case(rng, _ABSENT, "other"),
        }
        partition = rng.choice(list(offsets))
        offsets[partition] += _usual_or_edge_case(rng, 1, 2, 3, 200_000)
        hours = rng.choice([-49, -24, 0, 0, 1, 15, 24])
        milliseconds = rng.choice([0, 0, 1, 250])
        delay = timedelta(hours=hours, milliseconds=milliseconds)
        arrival = (
            BOUNDARY_TIME - timedelta(hours=rng.choice([0, 30]))
            if host.startswith("Q")
            else BOUNDARY_TIME + delay
        )
        key = _usual_or_edge_case(rng, host, None, "a")
        rows.append(
            make_message(
                offsets[partition],
                _serialize_with_noise(rng, _drop_absent(envelope)),
                partition,
                arrival,
                key,
            )
        )
    return rows


def _generate_devices(rng):
    identifiers = [None, "", *(f"m{i}" for i in range(20, 40))]
    return [
        {
            "host_id": host,
            "unix_time": rng.choice([_random_unix_time(rng), 9_999_999_999]),
            "computer_name": rng.choice(identifiers),
            "hardware_serial": rng.choice(identifiers),
            "cpu_brand": rng.choice(["X", " x", "É", "\tx", " ", None]),
            "cpu_logical_cores": rng.choice(["4", "", "x", "1234567890", None]),
        }
        for host in [*sorted(set(_HOSTS))[2:], *(f"retired{i}" for i in range(12))]
    ]


def _generate_package_history(rng):
    return [
        {
            "host_id": host,
            "unix_time": unix_time,
            "pkg_name": rng.choice(_PACKAGES),
            "pkg_version": rng.choice(_VERSIONS),
            "pkg_arch": _usual_or_edge_case(rng, "x", "y", "", None),
        }
        for host in [*_HOSTS, *(f"retired{i}" for i in range(30))]
        for unix_time in [_random_unix_time(rng) for _ in range(rng.randint(1, 3))]
        for _ in range(rng.choice([1, 3, 12, 12]))
    ]


def _generate_trips(rng, count):
    return [
        {
            "partitionpath": rng.choice(_PATHS),
            "uuid": rng.choice(_UUIDS),
            "ts": rng.choice([None, -1, 1, 2, 2]),
            "rider": rng.choice(["r1", "R1", "r2", "r3", "", None]),
            "driver": _usual_or_edge_case(
                rng, rng.choice(["d1", "d1", "d2"]), None, "", f"d{rng.randrange(99)}"
            ),
            "begin_lat": _usual_or_edge_case(rng, 1.0, None),
            "begin_lon": 2.0,
            "end_lat": _usual_or_edge_case(rng, 1.5, 2.5, 4.0, None),
            "end_lon": 2.0,
            "fare": rng.choice(
                [None, 0.0, 0.125, -0.125, 1.005, 20.0, 20.01, 35.5, 35.5]
            ),
            "commit_time": _usual_or_edge_case(
                rng, rng.choice(_COMMITS[:2]), *_COMMITS
            ),
        }
        for _ in range(count)
    ]


def _generate_trip_log(rng):
    rows = []
    for change_id, trip in enumerate(_generate_trips(rng, 600)):
        op = rng.choice("UUD")
        payload = (
            trip
            if op == "U"
            else {name: trip[name] for name in ("partitionpath", "uuid", "ts")}
        )
        rows.append(
            {
                **payload,
                "change_id": change_id,
                "op": op,
                "commit_time": rng.choice(_COMMITS[1:]),
            }
        )
    return rows


def _generate_trip_updates(rng):
    return [
        {
            **trip,
            "update_id": update_id,
            "uuid": _usual_or_edge_case(rng, trip["uuid"], None),
            "partitionpath": _usual_or_edge_case(
                rng, rng.choice(_PATHS[:-3]), None, "", "new"
            ),
        }
        for update_id, trip in zip(
            rng.sample(range(999), 150), _generate_trips(rng, 150)
        )
    ]


def _generate_trip_feed(rng):
    optional_fields_by_batch = {
        "20211123000000": {"tip": [None]},
        "20211124091108": {
            "tip": [1, 2],
            "rating": [4],
            "Tip": [3],
            "vehicle": [{}],
            "stops": [[]],
        },
        "20211124091109": {
            "tip": [0.5, 2],
            "rating": [4, 4.0, 4.5],
            "vehicle": [{"kind": "van"}],
        },
        "20211125000000": {
            "tip": [1, "2", True],
            "rating": [5, "5", "skipped", True, [1]],
            "vehicle": [
                {"kind": 7, "seats": 4},
                {"kind": "", "seats": 2.5, "Kind": "x"},
                "van",
                None,
            ],
            "shared": [True, False, "true", 1],
            "stops": [[1, 2], [{"at": 1}, None, "x"], "[1]", {}],
            "extra": [{"a": {"b": {"c": 1}}}, {"a": 2}, 10**19],
            "_op": ["D"],
        },
    }
    rows = []
    for line_id, trip in zip(rng.sample(range(999), 300), _generate_trips(rng, 300)):
        batch_time = rng.choice(list(optional_fields_by_batch))
        del trip["commit_time"]
        record = {
            name: _usual_or_edge_case(rng, value, _ABSENT, None, "3", 3, 1.5)
            for name, value in trip.items()
        }
        record |= {
            name: rng.choice([*values, _ABSENT])
            for name, values in optional_fields_by_batch[batch_time].items()
        }
        rows.append(
            {
                "line_id": line_id,
                "batch_time": batch_time,
                "json_text": _serialize_with_noise(rng, _drop_absent(record)),
            }
        )
    return rows


def _generate_delete_requests(rng):
    subject_ids_by_kind = {
        "trip": _UUIDS[6:],
        "rider": ["r1", "nobody"],
        "host": ["clone", "a", "É", "7", "nobody"],
    }
    return [
        {
            "request_id": request_id,
            "subject_kind": kind,
            "subject_id": _usual_or_edge_case(
                rng, rng.choice(subject_ids_by_kind[kind]), None, ""
            ),
            "partitionpath": _usual_or_edge_case(rng, rng.choice(_PATHS), None),
            "requested_at": BOUNDARY_TIME
            + timedelta(seconds=rng.choice([-(10**7), -1, 0, 0.999, 1, 10**6])),
        }
        for request_id, kind in enumerate(
            rng.choices(list(subject_ids_by_kind), [6, 1, 1], k=80)
        )
    ]
