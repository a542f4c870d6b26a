"""DuckDB reference query for the final result of the job in ``statement``."""

from duesbook.plans.updates_sql import CORRECTED_STATEMENT

STREAM_STATEMENT = f"SELECT * FROM {CORRECTED_STATEMENT}"
