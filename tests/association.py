"""Test data for a fictional association, small enough to compute its 2019 results by hand."""

from datetime import date
from decimal import Decimal

SUSPENSE_ACCOUNT_ID = 254827
MEMBERSHIP, MAGAZINE = 1, 9

# id: name, type, active, parent, remittance, bonus
ORGANISATIONS = {
    10: ("Alder", 1, True, 70, "3.00", "20.00"),
    11: ("Birch", 1, True, 70, "2.25", "10.00"),
    12: ("Cedar", 1, True, None, None, "20.00"),
    13: ("Dune", 1, True, 71, "3.00", "20.00"),
    14: ("Elm", 1, False, 71, "3.00", "20.00"),
    70: ("North", 7, True, None, "2.50", "5.00"),
    71: ("South", 7, True, None, "0.70", None),
    80: ("Agency", 3, True, None, None, "15.00"),
    SUSPENSE_ACCOUNT_ID: ("Suspense", 1, True, None, "3.00", None),
}

# id: active, archive reason, default branch, chosen branch, recruiter, start date
MEMBERS = {
    101: (True, None, 10, None, None, "2019-02-01"),
    102: (True, None, 10, None, 11, "2019-04-30"),
    103: (True, None, 10, None, 12, "2019-05-01"),
    104: (True, None, 10, 11, 10, "2015-01-01"),
    105: (False, 2, 10, 555, None, "2018-06-30"),
    106: (True, None, 10, None, None, "2018-07-01"),
    107: (False, 5, 10, None, None, "2019-02-01"),
    108: (None, None, 10, None, None, "2019-02-01"),
    109: (True, None, 12, None, None, "2015-01-01"),
    110: (False, None, 14, None, None, "2015-01-01"),
    111: (True, None, None, None, None, "2019-03-01"),
    112: (True, None, 10, None, 80, "2019-03-01"),
    113: (True, None, 11, None, 70, "2019-12-31"),
    114: (True, None, 10, None, None, "2015-01-01"),
    115: (True, None, 10, None, None, "2015-01-01"),
    116: (True, None, SUSPENSE_ACCOUNT_ID, None, None, "2015-01-01"),
}

# partner, start date, end date
PAID_MEMBERSHIPS = [
    (101, "2019-02-01", "2019-12-31"),
    (101, "2019-02-01", "2019-12-31"),
    (102, "2019-04-30", "2019-12-31"),
    (103, "2019-05-01", "2019-12-31"),
    (104, "2018-01-01", "2018-12-31"),
    (104, "2019-01-01", "2019-12-31"),
    (105, "2018-06-30", "2019-06-29"),
    (106, "2018-07-01", "2019-12-31"),
    (107, "2019-02-01", "2019-12-31"),
    (108, "2019-02-01", "2019-12-31"),
    (109, "2018-12-01", "2019-12-31"),
    (110, "2018-01-01", "2018-12-31"),
    (110, "2019-08-31", "2019-12-31"),
    (111, "2019-03-01", "2019-12-31"),
    (112, "2019-03-01", "2019-12-31"),
    (113, "2019-12-31", "2020-12-31"),
    (114, "2018-01-01", "2019-01-01"),
    (114, "2019-09-01", "2020-12-31"),
    (115, "2018-01-01", "2018-12-31"),
    (116, "2018-12-01", "2019-12-31"),
]


def to_decimal(text):
    return None if text is None else Decimal(text)


def make_statement_totals(members, remittance, recruited, bonus, total):
    return (
        members,
        to_decimal(remittance),
        recruited,
        to_decimal(bonus),
        to_decimal(total),
    )


# Cedar has a null rate, so its total is 0 and excludes its bonus.
DECEMBER_STATEMENT = [
    (10, "Alder", *make_statement_totals(2, "6.0", 0, "0.0", "6.0")),
    (11, "Birch", *make_statement_totals(1, "2.3", 1, "10.0", "12.3")),
    (12, "Cedar", *make_statement_totals(1, None, 1, "20.0", "0.0")),
    (13, "Dune", *make_statement_totals(0, "0.0", 0, "0.0", "0.0")),
    (70, "North", *make_statement_totals(3, "7.5", 1, "5.0", "12.5")),
    (71, "South", *make_statement_totals(1, "0.7", 0, "0.0", "0.7")),
    (None, "TOTAL", *make_statement_totals(None, "16.5", None, "35.0", "31.5")),
]


def line(line_id, partner, first, last, **overrides):
    """Build a paid membership line, with optional field overrides."""
    return {
        "id": line_id,
        "partner": partner,
        "membership_id": MEMBERSHIP,
        "state": "paid",
        "date_from": date.fromisoformat(first),
        "date_to": date.fromisoformat(last),
        **overrides,
    }


def _generate_partners():
    for org_id, (
        name,
        org_type,
        active,
        parent,
        remittance,
        bonus,
    ) in ORGANISATIONS.items():
        yield {
            "id": org_id,
            "name": name,
            "organisation_type_id": org_type,
            "active": active,
            "partner_up_id": parent,
            "remittance_exist_member": to_decimal(remittance),
            "remittance_new_member": to_decimal(bonus),
        }
    for member_id, (
        active,
        reason,
        branch,
        chosen_branch,
        recruiter,
        start,
    ) in MEMBERS.items():
        yield {
            "id": member_id,
            "active": active,
            "inactive_id": reason,
            "department_id": branch,
            "department_choice_id": chosen_branch,
            "recruiting_organisation_id": recruiter,
            "membership_start": date.fromisoformat(start),
        }


def tables(overrides=None):
    """Build the source tables, applying optional field overrides keyed by partner id."""
    canceled_late = {"state": "canceled", "date_cancel": date(2020, 1, 15)}
    return {
        "partners": [
            row | (overrides or {}).get(row["id"], {}) for row in _generate_partners()
        ],
        "membership_lines": [
            *(
                line(line_id, *values)
                for line_id, values in enumerate(PAID_MEMBERSHIPS, start=1)
            ),
            line(50, 115, "2019-01-01", "2019-12-31", membership_id=MAGAZINE),
            line(51, 115, "2019-01-01", "2019-12-31", **canceled_late),
        ],
        "products": [
            {"id": MEMBERSHIP, "membership_product": True},
            {"id": MAGAZINE, "membership_product": False},
        ],
    }
