"""Small synthetic tables covering the edge cases that the schemas allow.

They include nulls, duplicates, extreme ids, unusual text, fractional seconds, an empty week, and many timestamps and
lags that fall exactly on a boundary. The malformed export lines are synthetic as well.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import SEGMENT_COUNT_COLUMNS, at, minutes

USERS = [-(2**63), -7, 0, 2**63 - 1, *range(1, 18)]
POSTS = [None, -(2**63), 2**63 - 1, *range(1, 14)]
ACTIONS = [*["view"] * 8, *["like"] * 5, "View", "like ", "", None]
EDGE_CASE_VALUES = {
    "gender": [0, 1, 9, None],
    "age": [-1, 9, 10, 147, None],
    "os": [
        "iOS",
        "Android",
        "",
        " ",
        "unknown",
        '"Web" beta',
        "\\N",
        "a\\tb",
        "\uffee",
        "\U0001f600",
        None,
    ],
    "country": ["Russia", "Russia ", "T\u00fcrkiye", "Tu\u0308rkiye", "", None],
    "source": ["ads", "organic", "organic", "organic", "Ads", None],
}
ONE_MICROSECOND = timedelta(microseconds=1)
OFFSETS = [
    minutes(0),
    minutes(0),
    ONE_MICROSECOND,
    minutes(5),
    minutes(7.51),
    minutes(15) - ONE_MICROSECOND,
]
ARRIVAL_LAGS = [
    *[minutes(0)] * 12,
    minutes(-40),
    ONE_MICROSECOND,
    *map(minutes, (0.013, 10, 15, 20, 25, 60, 61, 600, 2100, 2160, 5000)),
]

FEED_HEADER = [
    "time",
    "user_id",
    "post_id",
    "action",
    "gender",
    "age",
    "os",
    "country",
    "source",
]
MESSAGE_HEADERS = [
    ["time", "user_id", "reciever_id", "gender", "age", "os", "country", "source"],
    ["os", "reciever_id", "extra", "time", "user_id"],
    ["time", "user_id", "receiver_id"],
    ["time", "user_id", "reciever_id", "os", "os"],
]
BAD_FIELDS = [
    *(
        "",
        "\\N",
        "-",
        "-0",
        "007",
        "+1",
        " 1",
        "1 ",
        "1\r",
        "1.0",
        "1e3",
        "\u0663",
        "2147483647",
        "2147483648",
    ),
    *("-9223372036854775808", "9223372036854775808", "0" * 30 + "5"),
    *(
        "2023-02-29 10:00:00",
        "2024-02-29 10:00:00",
        "2024-01-25 24:00:00",
        "2024-01-25 23:59:60",
    ),
    *(
        "2024-1-25 10:00:00",
        "2024-01-25T10:00:00",
        "2024-01-25 10:00:00.5",
        "0000-01-01 00:00:00",
    ),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all six input tables."""
    rng = random.Random(seed)
    profiles = {
        user: {
            name: rng.choice(values[:-1]) for name, values in EDGE_CASE_VALUES.items()
        }
        for user in USERS
    }
    feed = _generate_log(
        rng,
        profiles,
        2500,
        lambda _: {"post_id": rng.choice(POSTS), "action": rng.choice(ACTIONS)},
    )
    messages = _generate_log(
        rng,
        profiles,
        1200,
        lambda user: {"receiver_id": _random_receiver_id(rng, user)},
    )
    return {
        "feed_actions": feed,
        "message_actions": messages,
        "feed_exports": _generate_exports(
            rng, feed, [*[FEED_HEADER] * 4, FEED_HEADER[::-1], [*FEED_HEADER, ""]]
        ),
        "message_exports": _generate_exports(rng, messages, MESSAGE_HEADERS),
        "segment_history": _generate_segment_history(rng),
        "incidents": _generate_incidents(rng),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    """Sample from the hours before the default clock, or from a few fixed hours of days outside the second week of 2024."""
    if rng.random() < 0.3:
        start = at("2024-01-26 03:00") + minutes(
            15 * rng.choice([*range(35), *[32] * 8])
        )
    else:
        day = at("2023-12-28") + timedelta(
            days=rng.choice([*range(11), *range(18, 32)])
        )
        start = day + minutes(15 * rng.choice([0, 1, 2, 3, 4, 48, 94, 95]))
    return start + rng.choice(OFFSETS)


def _random_receiver_id(rng: random.Random, sender: int) -> int | None:
    receiver_index = (USERS.index(sender) + rng.choice([-1, 1, 1, 0])) % len(USERS)
    return (
        rng.choice([None, 99])
        if rng.random() < 0.1 or receiver_index % 7 == 0
        else USERS[receiver_index]
    )


def _generate_log(
    rng: random.Random, profiles: dict, size: int, make_event_fields
) -> list[dict]:
    rows = []
    for _ in range(size):
        user = 1 if rng.random() < 0.3 else rng.choice(USERS)
        row = {
            "ts": _random_timestamp(rng),
            "user_id": user,
            **make_event_fields(user),
            **profiles[user],
        }
        if user % 3 == 1 and rng.random() < 0.3:
            name = rng.choice(list(EDGE_CASE_VALUES))
            row[name] = rng.choice(EDGE_CASE_VALUES[name])
        rows += [
            {**row, "arrived_at": row["ts"] + rng.choice(ARRIVAL_LAGS)}
            for _ in range(rng.choice([1] * 9 + [3]))
        ]
    return sorted(rows, key=lambda row: row["arrived_at"])


def _generate_exports(
    rng: random.Random, events: list[dict], headers: list[list[str]]
) -> list[dict]:
    bodies = [
        None,
        "",
        "\n",
        "Error 503: try later",
        "\t".join(headers[0]),
        "\t".join(headers[0]) + "\r\n",
    ]
    for _ in range(40):
        header = rng.choice(headers)
        lines = [
            header,
            *(
                _generate_export_line(rng, rng.choice(events), header)
                for _ in range(40)
            ),
        ]
        bodies.append("\n".join(map("\t".join, lines)) + rng.choice(["\n", ""]))
    bodies.append(bodies[-1])
    return [
        {"export_id": export_id, "fetched_at": _random_timestamp(rng), "body": body}
        for export_id, body in enumerate(bodies)
    ]


def _generate_export_line(
    rng: random.Random, event: dict, header: list[str]
) -> list[str]:
    event = {
        **event,
        "time": event["ts"].replace(microsecond=0),
        "reciever_id": event.get("receiver_id"),
    }
    fields = ["\\N" if event.get(name) is None else str(event[name]) for name in header]
    while rng.random() < 0.45:
        fields[rng.randrange(len(fields))] = rng.choice(BAD_FIELDS)
    return rng.choice([*[fields] * 20, fields[:-1], [*fields, ""], [""], header])


def _generate_segment_history(rng: random.Random) -> list[dict]:
    rows = []
    for day in (
        date(2023, 12, 10) + timedelta(days=rng.randrange(22)) for _ in range(20)
    ):
        counts = {name: rng.randrange(3) for name in SEGMENT_COUNT_COLUMNS}
        for dimension in rng.choice(
            [*[("gender", "age", "os")] * 3, ("gender", "age", "OS"), ("os",)]
        ):
            for value in ("", "1"):
                rows.append(
                    {
                        "event_date": day,
                        "dimension": dimension,
                        "dimension_value": value,
                        **counts,
                    }
                )
        rows[-1]["users_sent"] += rng.random() < 0.2
    return rows


def _generate_incidents(rng: random.Random) -> list[dict]:
    rows = []
    for incident_id in range(40):
        start = _random_timestamp(rng)
        duration = rng.choice([None, *map(minutes, (-5, 0, 10, 15, 50))])
        product = rng.choice(
            ["Feednews", "Feednews", "Messages", "Messages", "messages"]
        )
        end = None if duration is None else start + duration
        rows.append(
            {
                "incident_id": incident_id,
                "product": product,
                "started_at": start,
                "ended_at": end,
            }
        )
    open_ended_incident = {
        "incident_id": 40,
        "product": "Messages",
        "started_at": at("2024-01-28"),
        "ended_at": at("9999-01-01"),
    }
    return [*rows, open_ended_incident]
