"""Jobs produce the same results from catalog tables and CSV dumps as from Parquet tables."""

import csv

import pytest

from duesbook import Sources
from duesbook.cli import main
from duesbook.plans.payouts import remittance_statement
from duesbook.sources.schemas import SOURCE_SCHEMAS
from duesbook.sources.tables import SourceError, read_table
from tests import association
from tests.association import DECEMBER_STATEMENT
from tests.tables import rows_of


def write_table_dump(output_dir, table):
    """Write an association table as a database-style CSV dump with reordered columns."""
    path = output_dir / f"{table}.csv"
    with path.open("w", newline="", encoding="utf-8") as stream:
        writer = csv.DictWriter(
            stream, ["further", *reversed(SOURCE_SCHEMAS[table].names)]
        )
        writer.writeheader()
        for row in association.tables()[table]:
            encoded_booleans = {
                name: "ft"[value]
                for name, value in row.items()
                if isinstance(value, bool)
            }
            writer.writerow(row | encoded_booleans)
    return f"csv:{path}"


def test_job_reads_mixed_catalog_csv_and_parquet_sources(
    spark, association_dir, tmp_path
):
    read_table(spark, association_dir, "membership_lines").createOrReplaceTempView(
        "erp_lines"
    )
    named_sources = {
        "partners": write_table_dump(tmp_path, "partners"),
        "membership_lines": "table:erp_lines",
    }
    statement_df = remittance_statement(
        spark, Sources(association_dir, **named_sources)
    )
    assert rows_of(statement_df) == DECEMBER_STATEMENT


def test_cli_accepts_named_sources(spark, tmp_path, capsys):
    options = [
        f"--source={table}={write_table_dump(tmp_path, table)}"
        for table in association.tables()
    ]
    main(
        [
            "scenario_run",
            "",
            "--name",
            "mine",
            "--rules",
            "late_cancellations",
            *options,
        ]
    )
    assert "|    mine|    10|   Alder|      3|       9.0|" in capsys.readouterr().out


def test_csv_source_distinguishes_null_from_empty_string(spark, tmp_path):
    path = tmp_path / "products.csv"
    path.write_text('name,id,membership_product\n,1,t\n"",2,\n" a,""b""\n\\",3,false\n')
    actual = rows_of(read_table(spark, Sources(products=f"csv:{path}"), "products"))
    assert actual == [(1, None, True), (2, "", None), (3, ' a,"b"\n\\', False)]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("id,name\n1,a\n", "column membership_product is missing"),
        ("id,name,membership_product\n1.5,a,t\n", "column id is no bigint: 1.5"),
    ],
)
def test_csv_schema_mismatch_raises_error(spark, tmp_path, content, complaint):
    (tmp_path / "products.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_table(spark, Sources(products=f"csv:{tmp_path}/products.csv"), "products")


@pytest.mark.parametrize(
    "source", ["table:no_such_table", "csv:/no/such/file", "xls:a", "a"]
)
def test_missing_or_unknown_source_raises_error(spark, source):
    with pytest.raises(SourceError, match="Table products"):
        read_table(spark, Sources(products=source), "products")
