"""Small synthetic input tables with a high rate of edge cases.

One hot key holds over a third of the rows. Timestamps fall on both sides of the epoch, tie, and
land exactly on window boundaries. Strings are deliberately unusual, and some JSON and CSV lines
are deliberately malformed.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from rillwork.sources import tables
from rillwork.sources.tables import Table
from tests.support import second

GUIDS = [7, 7, 7, 7, -3, 12, 2**32 + 7, 2**63 - 1, None]
EDGE_CASE_STRINGS = [
    "a",
    "A",
    " a ",
    "",
    'say "hi", then\r\nleave\\',
    "straße",
    "null",
    "￮",
    "😀",
    None,
]
GENDER_VALUES = ["male", "male", "male", "female", "Male", " male", "", 'a,"b"', None]
EVENT_NAMES = [
    "adShow",
    "adClick",
    "submitOrder",
    "payOrder",
    "addcart",
    "pageload",
    "e0x",
] * 2
EVENT_NAMES += ["pageLoad", "appLaunch", "putBack", "", "straße", None]
MALFORMED_JSON = [
    "",
    "null",
    "7",
    "[{}]",
    '{"id": 1',
    '{"id": 1}}',
    '{"id": 1} x',
    "{'id': 1}",
]
INVALID_INTEGERS = ["12", 1.5, 2.0, True, 2**64, None]


def generate_tables(seed: int = 0, start: int = -100) -> dict[Table, list[dict]]:
    """Generate rows for every table, in arrival order where the table has one.

    Event and arrival times begin about ``start`` seconds after the epoch.
    """
    rng = random.Random(seed)
    pick = rng.choice

    def generate_arrivals(count: int, intervals: list[float]) -> list[dict]:
        seq, clock, rows = -500, start, []
        for _ in range(count):
            seq = seq + pick([1, 1, 40])
            clock = clock + pick(intervals)
            rows.append({"seq": seq, "arrived_at": second(clock)})
        return rows

    def to_noisy_json(fields: dict) -> str:
        if rng.random() < 0.1:
            return pick(MALFORMED_JSON)
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() > 0.05
        }
        return json.dumps(sampled_fields, ensure_ascii=pick([True, False]))

    def maybe_corrupt(value):
        return value if rng.random() < 0.85 else pick(INVALID_INTEGERS)

    def simulate_redelivery(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 8)
        return rng.sample(rows, len(rows))

    def generate_record_metadata(count: int) -> list[dict]:
        base_time = datetime(2025, 5, 12, tzinfo=timezone.utc)
        return [
            {
                "partition_no": i % 3,
                "offset_no": i // 3 * 2,
                "rec_ts": base_time + timedelta(hours=i // 4 - pick([0, 0, 0, 9])),
            }
            for i in range(count)
        ]

    def make_event(row: dict) -> dict:
        lag_ms = pick([0, 0, 0, 0, 1, -1, 500, 2000, 4000, 12_000, 700_000])
        return row | {
            "guid": pick(GUIDS),
            "session_id": pick(["s", "s", "s", *EDGE_CASE_STRINGS]),
            "event_name": pick(EVENT_NAMES),
            "event_ts": pick(
                [int(row["arrived_at"].timestamp() * 1000) - lag_ms] * 12 + [None]
            ),
            "page_id": pick(EDGE_CASE_STRINGS),
            "duration_ms": pick([5, 5, 9, -1, 2**31 - 1, None]),
            "properties": pick(
                [None, {}, *[{"adId": pick("xy"), "note": pick(EDGE_CASE_STRINGS)}] * 4]
            ),
        }

    def make_click(row: dict) -> dict:
        fields = {
            "guid": maybe_corrupt(pick(GUIDS)),
            "sessionId": pick(EDGE_CASE_STRINGS),
            "eventId": pick(EVENT_NAMES),
            "eventTs": maybe_corrupt((start // 150 + rng.randrange(-4, 40)) * 150_000),
            "properties": pick(
                [
                    None,
                    "x",
                    {},
                    {"pageId": 404},
                    *[{"pageId": pick(EDGE_CASE_STRINGS)}] * 5,
                ]
            ),
        }
        payloads = [b"", "é".encode(), b"x", None]
        headers = [
            {"name": pick(["h1", "H1", "h2"]), "payload": pick(payloads)}
            for _ in range(3)
        ]
        return row | {
            "rec_key": pick(
                [None, to_noisy_json({"k1": maybe_corrupt(1), "k2": pick([2, 2**31])})]
            ),
            "rec_value": pick([None, *[to_noisy_json(fields)] * 15]),
            "headers": pick([None, [], headers, headers]),
        }

    def make_person(row: dict) -> dict:
        nested = {
            "formal": pick(EDGE_CASE_STRINGS),
            "nick": pick(EDGE_CASE_STRINGS),
            "height": pick([170, "tall", 2**31]),
        }
        fields = {
            "id": maybe_corrupt(pick(GUIDS)),
            "name": pick(
                [pick(EDGE_CASE_STRINGS), '{"nick": "x"}', nested, nested, {}]
            ),
            "nick": pick(EDGE_CASE_STRINGS),
            "age": maybe_corrupt(pick([-9, 0, 30, 2**31])),
            "gender": pick(GENDER_VALUES),
        }
        return row | {
            "rec_key": pick(EDGE_CASE_STRINGS),
            "rec_value": pick([None, *[to_noisy_json(fields)] * 5]),
        }

    def make_friend_line() -> str:
        info = pick([None, {"addr": pick(EDGE_CASE_STRINGS)}])
        friend = {
            "fid": maybe_corrupt(3),
            "name": pick(EDGE_CASE_STRINGS),
            "info": info,
        }
        friends = [pick([friend, friend, None, {}]) for _ in range(rng.randrange(6))]
        user = {
            "uid": maybe_corrupt(rng.randrange(99)),
            "name": pick(EDGE_CASE_STRINGS),
            "gender": pick(GENDER_VALUES),
        }
        return to_noisy_json(user | {"friends": pick([friends] * 6 + [None, "[]", {}])})

    def make_text_line(row: dict) -> dict:
        numbers = [
            "1",
            "1",
            "1",
            "-20",
            "007",
            "",
            " 1",
            "+1",
            "1.0",
            "١",
            str(2**31),
            str(2**63),
        ]
        quoted = [
            "a",
            "a",
            "",
            r"\N",
            "|a,b|",
            "|a||b|",
            "||",
            "|a|b",
            "|a",
            'a|"b',
            "|7|",
        ]
        dates = ["2025-05-12"] * 5 + ["2024-02-29", "2025-02-29", "2025-5-12"]
        fields = {
            "chat": [pick(["a", "A", "ß", "a b", "a,", "", "\t"]) for _ in range(5)],
            "codes": [
                pick(["b", "Bx", "bß", " bx", "", "ab", "b😀"]) for _ in range(2)
            ],
            "actions": [pick(numbers), pick(["x", ""]), "5", " p", pick(numbers)],
            "orders": [
                pick(["u", ""]),
                pick([*numbers, "2.5", "2."]),
                pick(dates),
                pick(hours),
            ],
            "people": [pick([*numbers, "#1", "|7|"]), pick(quoted), pick(quoted)],
        }
        feed = pick(list(fields))
        line = (" " if feed == "chat" else ",").join(fields[feed])
        return row | {"feed": feed, "line": pick([line] * 9 + [f"{line},", "", None])}

    def make_bid() -> dict:
        time = datetime(2025, 5, 12, 23, 30) + timedelta(
            seconds=rng.randrange(120) * 30
        )
        invalid_times = [
            f" {time}",
            f"{time}.5",
            "2025-02-30 00:00:00",
            "2025-05-12 24:00:00",
            None,
        ]
        return {
            "bidtime": pick(
                [f"{time}", f"{time}.000", f"{time}.999", pick(invalid_times)]
            ),
            "price": pick(
                [0.1, 0.2, 0.3, 0.3, 0.0, -1.0, float("nan"), float("inf"), None]
            ),
            "item": pick(EDGE_CASE_STRINGS),
            "supplier_id": pick(["a", "a", "a", *EDGE_CASE_STRINGS]),
        }

    def make_score_change(index: int) -> dict:
        score = pick([0.1, 0.2, 0.3, 50.0, 0.0, -4.5, 9000.0, None])
        row = {
            "name": pick(["x", "y", "", None]),
            "gender": pick(GENDER_VALUES),
            "score": score,
        }
        return {
            "change_no": index * 3,
            "changed_at": second(0),
            "op": pick("rcuuud"),
            "score_id": pick([7, rng.randrange(60)]),
            "after_row": pick([row] * 9 + [None]),
        }

    hours = ["00", "08", "23", f"{rng.randrange(24):02d}", "24", "8"]
    currencies = ["EUR", "EUR", "EUR", "USD", "eur"]
    timestamps = [*range(-5 * 10**6, 5 * 10**6, 10**6 // 2), None]
    user_ids = [*GUIDS, *range(100, 110)]
    return {
        tables.APP_EVENTS: [
            make_event(row)
            for row in generate_arrivals(600, [0, 0, 0.5, 1, 2] * 9 + [30, 31])
        ],
        tables.CLICK_LOG: simulate_redelivery(
            [make_click(row) for row in generate_record_metadata(180)]
        ),
        tables.PERSON_LOG: simulate_redelivery(
            [make_person(row) for row in generate_record_metadata(150)]
        ),
        tables.FRIEND_LINES: [
            {"seq": seq, "line": make_friend_line()} for seq in range(-20, 100)
        ],
        tables.TEXT_LINES: [
            make_text_line(row) for row in generate_arrivals(600, [0, 10, 15])
        ],
        tables.USER_UPDATES: [
            row
            | {
                "guid": pick(user_ids),
                "name": pick(EDGE_CASE_STRINGS),
                "gender": pick(GENDER_VALUES),
            }
            | {"age": pick([*range(-3, 9), None]), "city": pick(EDGE_CASE_STRINGS)}
            for row in generate_arrivals(120, [0, 10, 20])
        ],
        tables.EVENT_COUNTS: [
            row
            | {
                "guid": pick([*user_ids, 1]),
                "event_name": pick(EVENT_NAMES),
                "cnt": pick([-1, 0, 3, 9]),
            }
            for row in generate_arrivals(120, [0, 10, 20])
        ],
        tables.MEMBERS: [
            {
                "guid": guid,
                "name": pick(EDGE_CASE_STRINGS),
                "gender": pick(GENDER_VALUES),
                "age": pick([1, 8, None]),
            }
            | {"tags": pick([None, [], [None], ["a", "", "a"]])}
            | {"phone_numbers": pick([None, "", ",", "1,,😀 ,1"])}
            for guid in [7, -(2**63), 2**63 - 1, *range(104, 140)]
        ],
        tables.BIDS: simulate_redelivery([make_bid() for _ in range(250)]),
        tables.FX_ORDERS: simulate_redelivery(
            [
                {"order_id": i // 2, "currency": pick([*currencies, "XXX", None])}
                | {
                    "price": pick([2.5, 1.0, float("inf"), None]),
                    "order_time": pick(timestamps),
                }
                for i in range(150)
            ]
        ),
        tables.RATE_CHANGES: simulate_redelivery(
            [
                {"change_no": i, "op": pick("rcuud"), "currency": pick(currencies)}
                | {"rate": pick([i / 8] * 5 + [None]), "update_time": pick(timestamps)}
                for i in range(50)
            ]
        ),
        tables.SCORE_CHANGES: simulate_redelivery(
            [make_score_change(i) for i in range(250)]
        ),
        tables.DOCUMENTS: [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(
                ["﻿a a", *EDGE_CASE_STRINGS, "a\vb\fc\rd e f"]
            )
        ],
    }
