"""The batch jobs. Each takes a session and the folder of the source tables, and returns rows.

Beside each module, ``<module>_sql.py`` states the same results in plain DuckDB SQL. The jobs never
use it; the tests compare them with it.
"""
