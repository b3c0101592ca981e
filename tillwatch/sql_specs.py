"""Load the reference SQL queries that specify each plan's expected output.

The queries target DuckDB, read from views named after the source tables, and assume a run at 2024-01-31
00:00 UTC with default parameters. They favour readability over performance and serve as test oracles. A
``-- uses: a, b`` line makes the queries in ``a.sql`` and ``b.sql`` available as CTEs.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_spec(name: str, *extra_dirs: Path) -> str:
    """Load ``<name>.sql`` from this package or ``extra_dirs``, inlining its dependencies as CTEs."""
    (path,) = (
        path
        for directory in (_PACKAGE_DIR, *extra_dirs)
        for path in directory.rglob(f"{name}.sql")
    )
    query = path.read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", query, re.MULTILINE)
    if not uses_match:
        return query
    ctes = ",\n".join(
        f"{dependency} AS (\n{load_sql_spec(dependency, *extra_dirs)})"
        for dependency in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
