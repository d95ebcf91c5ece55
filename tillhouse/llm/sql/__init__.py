"""Brute-force reference implementations of the corpus queries in DuckDB SQL.

The statements assume unique, non-null ids. For queries that involve model training or random
sampling, the statement returns only the columns fully determined by the input tables.
"""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the named SQL statement, which depends only on the input tables."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
