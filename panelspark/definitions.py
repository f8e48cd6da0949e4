"""Reference SQL (DuckDB dialect) for each job's expected output, used by the tests.

Each ``.sql`` file is located next to its job and contains one query. The query references input
tables by name and declares its dependencies on other definitions in a ``-- uses: a, b`` line.
"""

import re
from pathlib import Path


def get_sql_definitions() -> dict[str, str]:
    """Map each definition name to a self-contained SQL statement over the input tables."""
    queries = {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        uses_match = re.search(r"^-- uses: (.+)$", queries[name], re.MULTILINE)
        upstream = [
            cte
            for dep in (uses_match[1].split(", ") if uses_match else [])
            for cte in resolve_dependencies(dep)
        ]
        return list(dict.fromkeys([*upstream, name]))

    def build_statement(name: str) -> str:
        # DuckDB 2.0 intermittently fails an internal assertion if threads share a materialized CTE.
        ctes = ",\n".join(
            f"{cte} AS NOT MATERIALIZED (\n{queries[cte]})"
            for cte in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(queries)}
