"""Reference DuckDB queries that define the expected job results.

The `.sql` file next to a job specifies its output and is not optimized for scale. Tests compare
the two results. A leading `-- uses: a, b` comment includes the named SQL files as CTEs.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_sql_files() -> dict[str, Path]:
    """Return the package's SQL file paths, keyed by file stem."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql_definition(name: str) -> str:
    """Load SQL file `name` as one query over the input tables, inlining dependencies as CTEs."""
    sql = list_sql_files()[name].read_text(encoding="utf-8")
    uses_match = _USES_PATTERN.search(sql)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{cte_name} AS (\n{load_sql_definition(cte_name)})"
        for cte_name in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
