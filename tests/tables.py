"""Write source tables from plain rows, and compare results with DuckDB."""

import importlib.util
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from duesbook.sources.schemas import SOURCE_SCHEMAS


def add_file(data_dir, table, rows):
    """Add a file of rows to a table and return it. Columns that a row leaves out are null."""
    folder = Path(data_dir, f"{table}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    content = pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_SCHEMAS[table]))
    file = folder / f"part-{len(list(folder.iterdir())):04d}.parquet"
    pq.write_table(content, file)
    return file


def write_tables(data_dir, **tables):
    """Write all source tables, empty unless given, and return the folder as a string."""
    for table in SOURCE_SCHEMAS:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def count_parquet_rows(files):
    """The number of rows in some Parquet files."""
    return sum(pq.read_metadata(file).num_rows for file in files)


def run_sql(data_dir, query):
    """The result of a DuckDB query over the tables in a folder, as an Arrow table."""
    with duckdb.connect(config={"threads": 1}) as database:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            database.read_parquet(str(files)).create_view(path.stem)
        return pa.table(database.sql(query))


def get_reference_sql(job):
    """The SQL that states a job's result, if there is any."""
    name = f"{job.__module__}_sql"
    if importlib.util.find_spec(name):
        return getattr(importlib.import_module(name), job.__name__.upper(), None)
    return None


def _to_row_multiset(table):
    columns = (column.to_pylist() for column in table.columns)
    return Counter(
        tuple(round(value, 8) if isinstance(value, float) else value for value in row)
        for row in zip(*columns)
    )


def assert_matches_sql(result, data_dir, query, may_be_empty=False):
    """The result has the query's column names, types and rows, in any row order."""
    actual = result.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert _to_row_multiset(actual) == _to_row_multiset(expected)
    assert may_be_empty or len(expected), "two empty results prove nothing"


def rows_of(result, *columns):
    """Some or all columns of a result, as a list of tuples."""
    return [tuple(row) for row in result.select(*(columns or result.columns)).collect()]


def collect_by_key(result, key, *columns):
    """A result as a mapping from its key to a value, or to a tuple of several."""
    rows = rows_of(result, key, *columns)
    mapping = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(mapping) == len(rows), f"{key} repeats"
    return mapping
