"""Generate small random tables with frequent nulls, boundary dates, ties, cycles and hot keys.

All names, addresses and deliberately malformed strings are synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

HOT_BRANCH, HOT_PARTNER, HOT_LINE = 1, 9, 1
ORGANISATION_IDS = [1, 2, 3, 4, 5, 6, 7, 8, 10, 11, 12, 13, 14, 15, -3, 105, 254827]
PERSON_IDS = [HOT_PARTNER, -10, *range(1000001, 1000160)]
DANGLING_ID = 777

ORGANISATION_NAMES = [
    *[None, "", " ", "unknown", "no umbrella", "TOTAL"],
    *["Velquiras Marsh", "Velquiras Marsh", " velquiras  MARSH", "Élan", "Élan"],
    *[
        'The "Old" Mill, east',
        "Two\r\nlines",
        "Back\\slash\\",
        "\U0001f332 Pines",
        "Ａ Wide",
    ],
]
PERSON_NAMES = [
    *[
        None,
        "",
        "a",
        "b",
        "ab",
        "Ana Lind",
        "ana  lind ",
        "Ana Lund",
        "Anna Lind",
        "Ana Lnid",
    ],
    *["Zoë Berg", "Zoe Berg", "Zoë Berg", "Zo\U0001f332 Berg", "Ana\tLind"],
]
ZIPS = [None, "", "1000 AA", "1000aa", " 1000 AA", "2000 BB", "3000 CC", "4000 DD"]
RATES = [
    None,
    *map(Decimal, ["0", "0.04", "0.05", "2.25", "-2.25", "3", "20", "99.94"]),
]
DAYS = [
    date(year, month, day)
    for year in (2016, 2017, 2018, 2019, 2019, 2020)
    for month, day in [
        *[
            (1, 1),
            (1, 2),
            (2, 28),
            (4, 30),
            (5, 1),
            (6, 1),
            (6, 30),
            (7, 1),
            (8, 31),
            (9, 1),
        ],
        *[(11, 3), (11, 18), (11, 30), (12, 1), (12, 31)],
    ]
]
ONE_MICROSECOND = timedelta(microseconds=1)
BOUNDARY_TIMESTAMPS = [
    timestamp + offset
    for timestamp in (
        datetime(2017, 11, 1),
        datetime(2019, 5, 23),
        datetime(2019, 12, 18),
    )
    for offset in (
        -ONE_MICROSECOND,
        timedelta(0),
        timedelta(days=5),
        timedelta(days=14),
        timedelta(days=45),
    )
]

# No rows reference these organisations, so their out-of-range rates must not fail any job.
UNUSED_OUT_OF_RANGE_RATES = [
    {
        "id": org_id,
        "name": name,
        "organisation_type_id": 9,
        "remittance_exist_member": Decimal(250),
        "remittance_new_member": Decimal(-250),
    }
    for org_id, name in [(300, ""), (301, "Velquiras Marsh")]
]


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, values, null=0.0, hot=None):
        if self.random.random() < null:
            return None
        if hot is not None and self.random.random() < 1 / 3:
            return hot
        return self.random.choice(values)

    def link(self, null):
        return self.pick(
            [*ORGANISATION_IDS, DANGLING_ID, 0, *PERSON_IDS[:3]], null, hot=HOT_BRANCH
        )

    def partner(self, partner_id):
        is_organisation = partner_id in ORGANISATION_IDS
        email = f"user{self.random.randrange(120)}@example.invalid"
        return {
            "id": partner_id,
            "name": self.pick(ORGANISATION_NAMES if is_organisation else PERSON_NAMES),
            "zip": self.pick(ZIPS),
            "email": self.pick([None, "none", "", email, f" {email.upper()}"]),
            "active": self.pick([True, True, True, False], null=0.05),
            "inactive_id": self.pick([0, 2, 3, 11, 40], null=0.3),
            "organisation_type_id": (
                self.pick([1, 1, 1, 7, 7, 3]) if is_organisation else None
            ),
            "department_id": self.link(null=0.7 if is_organisation else 0.1),
            "department_choice_id": self.link(null=0.6),
            "recruiting_organisation_id": self.link(null=0.3),
            "partner_up_id": self.link(null=0.15 if partner_id < 1000002 else 0.9),
            "remittance_exist_member": self.pick(RATES),
            "remittance_new_member": self.pick(RATES),
            "create_date": self.pick(BOUNDARY_TIMESTAMPS, null=0.2),
            "membership_start": self.pick(DAYS[:45], null=0.1),
            "membership_pay_date": self.pick(DAYS, null=0.2),
            "membership_end": self.pick(DAYS, null=0.5),
        }

    def line(self, line_id):
        return {
            "id": line_id,
            "partner": self.pick(
                [*PERSON_IDS, *ORGANISATION_IDS, DANGLING_ID], 0.02, HOT_PARTNER
            ),
            "membership_id": self.pick([2, 2, 2, 5, 5, 12, 12, 4, 208, 999], null=0.02),
            "state": self.pick(
                [*["paid"] * 10, "canceled", "canceled", "Paid", "paid "], 0.02
            ),
            "date_from": self.pick(DAYS, null=0.05),
            "date_to": self.pick([*DAYS[20:], date(2099, 12, 31), date.max], null=0.05),
            "date_cancel": self.pick(DAYS[-20:], null=0.5),
            "member_price": self.pick([Decimal("10"), Decimal("25.55")], null=0.1),
            "create_date": self.pick(BOUNDARY_TIMESTAMPS, null=0.1),
        }

    def entry(self, entry_id):
        return {
            "id": entry_id,
            "line_id": self.pick(range(1, 750), null=0.05, hot=HOT_LINE),
            "credit": self.pick(
                [*map(Decimal, ["10", "15.55", "25.55", "-10", "0"])], null=0.05
            ),
            "create_date": self.pick(BOUNDARY_TIMESTAMPS, null=0.05),
            "last_rec_date": self.pick(DAYS, null=0.2),
        }

    def changes(self, make_row, ids, hot, count):
        for change_id in self.random.sample(range(count), count):
            row_id = self.pick(ids, hot=hot)
            op = self.pick(["update", "update", "update", "insert", "delete", "DELETE"])
            changed_at = datetime(2020, 2, 1) + timedelta(
                hours=self.random.randrange(12)
            )
            row = (
                {"id": row_id}
                if op == "delete" or change_id % 7 == 0
                else make_row(row_id)
            )
            yield {"change_id": change_id, "changed_at": changed_at, "op": op, **row}

    def redelivered(self, rows):
        rows = list(rows)
        rows += self.random.sample(rows, len(rows) // 8)
        self.random.shuffle(rows)
        return rows


def tables(seed=1):
    """Generate all source tables as lists of rows, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    partner_ids = [*ORGANISATION_IDS, *PERSON_IDS]
    return {
        "partners": [*map(generator.partner, partner_ids), *UNUSED_OUT_OF_RANGE_RATES],
        "membership_lines": [generator.line(line_id) for line_id in range(1, 700)],
        "move_lines": generator.redelivered(
            generator.entry(entry_id) for entry_id in range(600)
        ),
        "partner_changes": generator.redelivered(
            generator.changes(
                generator.partner,
                [*partner_ids, DANGLING_ID, 2000001],
                HOT_PARTNER,
                150,
            )
        ),
        "line_changes": generator.redelivered(
            generator.changes(generator.line, range(1, 750), HOT_LINE, 300)
        ),
        "products": [
            {"id": product_id, "membership_product": flag}
            for product_id, flag in {
                2: True,
                5: True,
                12: True,
                4: None,
                208: False,
            }.items()
        ],
        "inactive_reasons": [
            {"id": 2, "name": "Moved"},
            {"id": 3},
            {"id": 8, "name": "Unused"},
        ],
        "umbrella_mapping": [
            {
                "priority": generator.pick([1, 2]),
                "branch_id": generator.pick([*ORGANISATION_IDS, 0], hot=HOT_BRANCH),
                "excluded_postcode": generator.pick(ZIPS),
                "umbrella_name": generator.pick(
                    ["East", "east", "West", "no umbrella"]
                ),
            }
            for _ in range(20)
        ],
        "umbrella_tariff": [
            {"umbrella_name": "East", "umbrella_id": 2, "rate": Decimal("2.5")},
            {"umbrella_name": "West", "umbrella_id": 5, "rate": Decimal("0.7")},
        ],
        "rate_overrides": [
            {
                "org_id": org_id,
                "remittance_exist_member": generator.pick(RATES),
                "remittance_new_member": generator.pick(RATES),
            }
            for org_id in (1, 2, 3, 4, DANGLING_ID)
        ],
    }
