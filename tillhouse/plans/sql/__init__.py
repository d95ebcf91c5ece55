"""DuckDB SQL reference implementations of the jobs under the default settings.

The statements favour readability over speed, and the tests compare each job with its reference
statement. A statement declares its dependencies in a line that starts with ``-- uses:``.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load the named statement with its dependencies inlined, so it needs only the input tables."""
    return inline_dependencies(_text(name))


def inline_dependencies(sql: str) -> str:
    """Prepend a query's direct and transitive dependencies as CTEs."""
    if not (dependencies := _resolve_dependencies(sql)):
        return sql
    ctes = ",\n".join(f"{name} AS (\n{_text(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_text(name)), name)
        )
    )


def _text(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
