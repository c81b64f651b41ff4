"""Loader for the reference `.sql` files stored alongside the jobs.

Each file expresses a job's result over the tables of a dataset folder in plain DuckDB SQL, without
optimizing for scale. The tests compare job output against these queries. A file can declare
dependencies on other files with a `-- uses: NAME, NAME` line.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statement(name: str) -> str:
    """Load `NAME.sql` as a self-contained statement, including its dependencies."""
    (path,) = _PACKAGE_DIR.glob(f"*/{name}.sql")
    return prepend_ctes(path.read_text(encoding="utf-8"))


def prepend_ctes(sql: str) -> str:
    """Prepend a statement's declared dependencies as CTEs."""
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{load_statement(name)})"
        for name in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
