from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duesbook.plans.audits import duplicate_ledger_rows
from duesbook.plans.payouts import remittance_statement
from duesbook.plans.quality import load_source_tables
from duesbook.sources.tables import SourceError
from tests.tables import rows_of, write_tables


@pytest.mark.parametrize("job", [load_source_tables, remittance_statement])
@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ({"id": [1], "name": ["a"]}, "membership_product is missing"),
        (
            {"id": ["1"], "name": ["a"], "membership_product": [True]},
            "id is string, not bigint",
        ),
    ],
)
def test_schema_mismatch_is_rejected(spark, tmp_path, job, columns, message):
    (file,) = Path(write_tables(tmp_path), "products.parquet").iterdir()
    pq.write_table(pa.table(columns), file)
    with pytest.raises(SourceError, match=message):
        job(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("table", "ids", "message"),
    [
        ("partners", [1, None], "partners: id is null"),
        ("partners", [1, 1], "partners: id 1 is repeated"),
        ("partners", [0], "partners: id 0 is reserved"),
        ("products", [None], "products: id is null"),
        ("products", [0, 2, 2], "products: id 2 is repeated"),
    ],
)
def test_invalid_primary_keys_are_rejected(spark, tmp_path, table, ids, message):
    data_dir = write_tables(tmp_path, **{table: [{"id": key} for key in ids]})
    with pytest.raises(SourceError, match=message):
        load_source_tables(spark, data_dir)


def test_each_row_of_duplicated_member_is_reported_once_per_duplicate(spark, tmp_path):
    ledger = {
        "member_id": [1, 2, 2, 3, 3, 3],
        "branch_name": ["a", "b", None, "c", "c", "d"],
    }
    pq.write_table(pa.table(ledger), tmp_path / "ledger.parquet")
    actual = rows_of(duplicate_ledger_rows(spark, str(tmp_path)))
    expected = [
        (2, "b", 2),
        (2, None, 2),
        *((3, name, r) for name in "ccd" for r in (2, 3)),
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
