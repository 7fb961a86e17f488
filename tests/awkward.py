"""Generate a small synthetic export for the tests in which nearly every value is an edge case.

Keys and timestamps come from tiny pools, so ties, duplicates, nulls and boundary values are common.
The malformed and unusual JSON lines are deliberate.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

from floodmark.datasets import EXPORT_TIME
from floodmark.functions.times import EPOCH

MICROSECOND = timedelta(microseconds=1)
WATERMARK = datetime(2025, 5, 31, 23, 30, 0, 500, tzinfo=UTC)

OLD_STAMPS = [None, EPOCH, EPOCH - timedelta(days=9), WATERMARK]
OLD_STAMPS += [WATERMARK - timedelta(days=days) for days in (1, 7, 30)]
NEW_STAMPS = [
    WATERMARK + MICROSECOND,
    WATERMARK + timedelta(days=9),
    EXPORT_TIME - MICROSECOND,
]
TIME_OFFSETS = [
    timedelta(seconds=seconds) for seconds in (0, 0, 0, 60, 3600, 86400, -86400)
]
TIME_OFFSETS += [MICROSECOND, -MICROSECOND, timedelta(seconds=60) + MICROSECOND]
DAYS = [
    date(2024, 2, 29),
    date(2025, 1, 31),
    date(2025, 2, 28),
    date(2025, 4, 2),
    date(2025, 6, 30),
]

UIDS = [None, "", "u1", "u1", "U1", " u1", "u2", "u3", "ü4", "u5"]
PLAN_IDS = [
    "",
    "P1",
    "p1 ",
    "é",
    "\U0001f600",
    "￮",
    *(f"p{number}" for number in range(24)),
]
AMOUNTS = [
    "0",
    "5",
    "5",
    "5",
    "10",
    "-5",
    "1.005",
    "-1.005",
    "0.0049",
    "12345678901234.5678",
]
RATES = ["0", "-1", "1", "1.0000005", "0.00000012", "1234567890.12345678"]
TEXTS = [
    None,
    "",
    "  ",
    "QA",
    "QA",
    "qa",
    'say "hi"\n\\',
    "null",
    "é",
    "é",
    "\U0001f600",
]
MALFORMED_LINES = [None, "", "null", "[]", "7", '"text"', '{"_id": "1", "txn_id": "t1"']
MALFORMED_LINES += [
    '{"_id": "1", "txn_id": "t1"}' + suffix
    for suffix in (" x", "{}", ",{}", "]", '],"1"]')
] + ['{"_id": "1", "txn_id": "t1", "a": 1, "a": 2}', "{'_id': '1', 'txn_id': 't1'}"]
INVALID_TIMESTAMPS = [
    "",
    "soon",
    "2025-02-30T00:00:00",
    "2025-06-20",
    "2025-06-20 10:00:00",
    17,
    {"a": 1},
]
INVALID_TIMESTAMPS += [
    "2025-06-20T10:00",
    "2025-06-20T10:00:00\n",
    "2025-06-20T24:00:00Z",
]
EDGE_CASE_NUMBERS = [
    "n/a",
    "12,50",
    "NaN",
    "",
    " 5",
    "1e30",
    "1.2345e2",
    1.5e-7,
    1e30,
    True,
    {"v": 1},
]


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.txn_ids = ["", "T1", *(f"t{number}" for number in range(240))]

    def tables(self) -> dict[str, list[dict]]:
        plans = [self.plan(key) for key in self.some(PLAN_IDS, 0.8)]
        transactions = [self.transaction(key) for key in self.some(self.txn_ids, 0.9)]
        lines = [self.extract_line() for _ in range(160)]
        return {
            "savings_plan": plans,
            "savings_transaction": transactions,
            "user_documents": [
                {"line_id": -n, "doc": self.document()} for n in range(120)
            ],
            "staging_users": [self.raw_user(str(n)) for n in self.some(range(40), 0.6)],
            "staging_savings_plan": self.raw(plans, self.plan, "plan_id", PLAN_IDS),
            "staging_savings_transaction": self.raw(
                transactions, self.transaction, "txn_id", self.txn_ids
            ),
            "user_changes": self.feed([{"doc": self.document()} for _ in range(120)]),
            "plan_changes": self.feed([self.plan_write(plans) for _ in range(90)]),
            "transaction_changes": self.feed(
                [
                    self.transaction(self.pick([None, *self.txn_ids[:50]]))
                    for _ in range(150)
                ]
            ),
            "transaction_lines": [
                {"line_id": n, "file_name": f"extract_{n % 3}.jsonl", "body": body}
                for n, body in enumerate(lines)
            ],
        }

    def some(self, values, fraction):
        return [value for value in values if self.random.random() < fraction]

    def maybe(self, value, probability=0.9):
        return value if self.random.random() < probability else None

    def plan_id(self):
        return self.pick(["p0", self.pick([None, *PLAN_IDS])])

    def time(self):
        day = self.pick(DAYS)
        return datetime(day.year, day.month, day.day, tzinfo=UTC) + self.pick(
            TIME_OFFSETS
        )

    def stamps(self):
        return {
            "updated_at": self.pick(OLD_STAMPS + NEW_STAMPS),
            "deleted_at": self.maybe(self.time(), 0.12),
        }

    def plan(self, key):
        return {
            "plan_id": key,
            "product_type": self.pick(TEXTS),
            "customer_uid": self.pick(UIDS),
            "amount": self.maybe(Decimal(self.pick(AMOUNTS))),
            "frequency": self.pick(
                [None, "daily", " Weekly", "monthly", "MONTHLY ", "\tdaily"]
            ),
            "start_date": self.maybe(self.pick([*DAYS, date(2025, 8, 1)])),
            "end_date": self.maybe(self.pick([*DAYS, date(2099, 12, 31)]), 0.6),
            "status": self.pick(
                [None, "active", "active", " ACTIVE", "cancelled", "completed"]
            ),
            "created_at": self.maybe(self.time()),
            **self.stamps(),
        }

    def plan_write(self, plans):
        timestamp_only_update = {
            **self.pick(plans),
            "updated_at": self.pick(NEW_STAMPS),
        }
        return self.pick([timestamp_only_update, self.plan(self.plan_id())])

    def transaction(self, key):
        return {
            "txn_id": key,
            "plan_id": self.plan_id(),
            "amount": self.maybe(Decimal(self.pick(AMOUNTS))),
            "currency": self.pick(["QRN", "QRN", "QRN", None, None, "qrn", ""]),
            "side": self.pick(
                ["buy", "buy", "buy", " BUY", "sell", "Sell ", "fee", "buy\t", None]
            ),
            "rate": self.maybe(Decimal(self.pick(RATES))),
            "txn_timestamp": self.maybe(self.time()),
            **self.stamps(),
        }

    def feed(self, records):
        change_ids = self.random.sample(range(-50, 1000), len(records))
        changes = []
        for change_id, record in zip(change_ids, records):
            committed_at = (
                EXPORT_TIME
                + timedelta(weeks=self.pick(range(4)))
                + self.pick(TIME_OFFSETS)
            )
            if "updated_at" in record and self.maybe(True, 0.6):
                record = {
                    **record,
                    "updated_at": committed_at - self.pick(TIME_OFFSETS),
                }
            changes.append(
                {"change_id": change_id, "committed_at": committed_at, **record}
            )
        changes += self.some(changes, 0.2) + changes[:1] * 20
        self.random.shuffle(changes)
        return changes

    def iso(self, timestamp):
        offset_minutes = self.pick([0, 0, 60, -300, 330, -30])
        text = timestamp.astimezone(
            timezone(timedelta(minutes=offset_minutes))
        ).isoformat()
        return text.replace("+00:00", self.pick(["", "Z", "+00:00"]))

    def encode(self, record):
        """Serialize a record as JSON with mixed UTC offsets, some numbers quoted and some null fields omitted."""

        def encode_value(value):
            if isinstance(value, Decimal):
                return self.pick([f"{value:f}", f"{value:f}", f'"{value:f}"'])
            if isinstance(value, date):
                return f'"{self.iso(value) if isinstance(value, datetime) else value}"'
            return json.dumps(value, ensure_ascii=self.pick([True, False]))

        fields = [
            item
            for item in record.items()
            if item[1] is not None or self.maybe(True, 0.7)
        ]
        self.random.shuffle(fields)
        return (
            "{"
            + ", ".join(f'"{name}": {encode_value(value)}' for name, value in fields)
            + "}"
        )

    def raw(self, source_rows, make_record, key_column, keys):
        source_by_key = {row[key_column]: row for row in source_rows}
        payloads = []
        for key in self.some(keys, 0.8):
            generated = make_record(key)
            changed_field = self.pick(list(generated))
            record = {
                **source_by_key.get(key, generated),
                **self.pick([{}, {changed_field: generated[changed_field]}]),
            }
            if record["updated_at"] in NEW_STAMPS:
                record["updated_at"] = WATERMARK
            payloads.append(
                {"data": self.encode({**record, "channel": self.maybe("k7", 0.3)})}
            )
        return payloads

    def user(self):
        emails = [
            None,
            "",
            "a@x.example",
            " A@X.example",
            "é@x.example",
            "É@x.example",
            "u2",
        ]
        contact = {
            "email": self.maybe(self.pick(emails), 0.5),
            "phone": self.pick([None, 7, "7", ""]),
        }
        nested = {"a/b~": [[], {}, [None, 1.5, True, {"": [[["deep"]]]}]], "n": -0.25}
        return {
            "Uid": self.pick(UIDS),
            self.pick(["firstName", "firstName", "firstname"]): self.pick(TEXTS[:5]),
            "lastName": self.pick(["Lum", "Lum", "Lum", False]),
            "occupation": self.pick(
                ["nurse", "nurse", ["a", "é"], {"a": 1, "b": [2.5]}]
            ),
            "state": self.pick([*TEXTS, 16]),
            "contact": self.pick([contact, contact, contact, None, "u2", [contact]]),
            "extra": self.maybe(nested, 0.3),
        }

    def raw_user(self, key):
        updated_at = self.pick(OLD_STAMPS)
        return {
            "data": self.encode(
                {"_id": key, **self.user(), "last_updated_at": updated_at}
            )
        }

    def document(self):
        if self.maybe(True, 0.12):
            return self.pick(MALFORMED_LINES)
        n = self.pick(range(40))
        key = self.pick(
            [str(n), n, {"$oid": str(n)}] * 5 + [None, 1.5, True, [n], {"$oid": n}, ""]
        )
        timestamp = self.iso(self.pick(OLD_STAMPS[1:] + NEW_STAMPS * 3))
        updated_at = self.pick(
            [timestamp, timestamp, timestamp, None, self.pick(INVALID_TIMESTAMPS)]
        )
        timestamp_variants = [
            {"last_updated_at": updated_at},
            {"last_updated_at": {"$date": updated_at}},
        ] * 2
        text = self.encode(
            {"_id": key, **self.user(), **self.pick([*timestamp_variants, {}])}
        )
        return self.pick([text, text, f" {text}\t"])

    def extract_line(self):
        if self.maybe(True, 0.1):
            return self.pick(MALFORMED_LINES)
        record = self.transaction(self.pick([None, 7, *self.txn_ids[:40]]))
        for name in ("amount", "rate"):
            # DuckDB reads unquoted numbers as doubles, so write high-precision values as strings.
            if record[name] and record[name] > 1000:
                record[name] = str(record[name])
            if self.maybe(True, 0.15):
                record[name] = self.pick(EDGE_CASE_NUMBERS)
        for name in self.some(["txn_timestamp", "updated_at", "deleted_at"], 0.07):
            record[name] = self.pick(INVALID_TIMESTAMPS)
        return self.encode(record)
