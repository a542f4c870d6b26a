"""Schema definitions for the source tables and stored results."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from duesbook.period import BOUNDS

BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(10, 2)
RATE = DecimalType(3, 1)
AMOUNT = DecimalType(18, 1)
CENTS = DecimalType(18, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def prepend_columns(schema: StructType, /, **columns: DataType) -> StructType:
    """Return a new schema with the given columns prepended."""
    return StructType(build_schema(**columns).fields + schema.fields)


def _build_cdc_schema(table_schema: StructType) -> StructType:
    return prepend_columns(table_schema, change_id=LONG, changed_at=TIMESTAMP, op=TEXT)


PARTNERS = build_schema(
    id=LONG,
    name=TEXT,
    zip=TEXT,
    email=TEXT,
    active=BOOLEAN,
    inactive_id=LONG,
    organisation_type_id=INT,
    department_id=LONG,
    department_choice_id=LONG,
    recruiting_organisation_id=LONG,
    partner_up_id=LONG,
    remittance_exist_member=PRICE,
    remittance_new_member=PRICE,
    create_date=TIMESTAMP,
    membership_start=DATE,
    membership_pay_date=DATE,
    membership_state=TEXT,
    membership_stop=DATE,
    membership_renewal_date=DATE,
    membership_end=DATE,
    membership_cancel=DATE,
    notes=TEXT,
)

MEMBERSHIP_LINES = build_schema(
    id=LONG,
    partner=LONG,
    membership_id=LONG,
    state=TEXT,
    date_from=DATE,
    date_to=DATE,
    date_cancel=DATE,
    member_price=PRICE,
    create_date=TIMESTAMP,
)

SOURCE_SCHEMAS = {
    "partners": PARTNERS,
    "membership_lines": MEMBERSHIP_LINES,
    "partner_changes": _build_cdc_schema(PARTNERS),
    "line_changes": _build_cdc_schema(MEMBERSHIP_LINES),
    "move_lines": build_schema(
        id=LONG, line_id=LONG, credit=PRICE, create_date=TIMESTAMP, last_rec_date=DATE
    ),
    "products": build_schema(id=LONG, name=TEXT, membership_product=BOOLEAN),
    "inactive_reasons": build_schema(id=LONG, name=TEXT),
    "umbrella_mapping": build_schema(
        priority=INT, branch_id=LONG, excluded_postcode=TEXT, umbrella_name=TEXT
    ),
    "umbrella_tariff": build_schema(umbrella_name=TEXT, umbrella_id=LONG, rate=RATE),
    "rate_overrides": build_schema(
        org_id=LONG, remittance_exist_member=PRICE, remittance_new_member=PRICE
    ),
}

CALENDAR = build_schema(**dict.fromkeys(BOUNDS, DATE), run_day=DATE)

LEDGER = build_schema(
    member_id=LONG,
    branch_id=LONG,
    branch_name=TEXT,
    branch_rate=RATE,
    new_member_id=LONG,
    recruiter_id=LONG,
    recruiter_name=TEXT,
    bonus_rate=RATE,
    umbrella_id=LONG,
    umbrella_name=TEXT,
    umbrella_rate=RATE,
    postcode=TEXT,
    created_date=DATE,
    start_date=DATE,
    pay_date=DATE,
    cohort=TEXT,
    active=BOOLEAN,
)

STATEMENT = build_schema(
    org_id=LONG,
    org_name=TEXT,
    members=LONG,
    remittance=AMOUNT,
    recruited=LONG,
    bonus=AMOUNT,
    total=AMOUNT,
)

# Stored statements include the tier so that their sort order can be restored.
TIERED_STATEMENT = prepend_columns(STATEMENT, tier=INT)
