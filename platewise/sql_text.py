"""Reference SQL for the queries that have a plain SQL equivalent.

The statements use the DuckDB dialect and refer to the Parquet datasets by name.
They are the simplest definition of each query's result, and the tests check queries against them.
"""

from importlib import resources


def load_sql_statements(package: str) -> dict[str, str]:
    """Load the statements in a package's ``sql`` folder, keyed by query name."""
    files = sorted(
        (resources.files(package) / "sql").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
        if file.name.endswith(".sql")
    }
