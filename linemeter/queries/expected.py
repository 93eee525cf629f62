"""Reference implementations of the queries in DuckDB SQL, used as expected results in tests.

The statements read each table through a view of the same name. They favour clarity over
performance and share the decoding logic in ``sql/decoded_tables.sql``.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

# Queries whose expected result is defined by a SQL file with a different name.
_SHARED_STATEMENTS = {
    "remaining_calls_to_csv": "remaining_calls",
    "remaining_calls_to_table": "remaining_calls",
    "churn_totals_to_table": "churn_totals",
    "average_charge_to_table": "average_charge",
    "charge_bands_to_table": "charge_bands",
    "charge_counts_vs_stored_average": "charge_counts",
    "run_all_jobs": "headline_figures",
}


def _file(name: str) -> Traversable:
    return files(__package__) / "sql" / f"{_SHARED_STATEMENTS.get(name, name)}.sql"


def build_statement(select_sql: str) -> str:
    """Build a complete SQL statement from a ``SELECT`` over the decoded tables."""
    return f"{_file('decoded_tables').read_text(encoding='utf-8')}SELECT * FROM (\n{select_sql}\n)"


def has_expected_sql(query_name: str) -> bool:
    """Return whether the query has reference SQL. Approximate and model queries have none."""
    return _file(query_name).is_file()


def load_expected_sql(query_name: str) -> str:
    """Return the complete SQL statement that computes the query's expected result."""
    return build_statement(_file(query_name).read_text(encoding="utf-8"))
