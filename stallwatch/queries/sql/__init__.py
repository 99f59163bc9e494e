"""DuckDB SQL reference implementations of the queries, run against the archive's tables.

The statements are deliberately brute force: the tests use them to validate the Spark jobs. Each query
module has a directory with one file per query, and `shared` contains common subqueries.

Each file is a single SELECT. A `-- uses: a, b` line declares the other files it reads as tables, and
`a as b` substitutes file a for file b throughout the statement.
"""

import re
from importlib.resources import files

_FILES = {
    file.name.removesuffix(".sql"): file
    for folder in files(__name__).iterdir()
    if folder.is_dir()
    for file in folder.iterdir()
    if file.name.endswith(".sql")
}


def has_statement(query_name: str) -> bool:
    """Return whether the query has a SQL reference implementation."""
    return query_name in _FILES


def statement(query_name: str) -> str:
    """Build a self-contained SQL statement with the query and its dependencies as CTEs, in dependency order."""
    cte_bodies: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        file_name, _, alias = reference.partition(" as ")
        if (alias or file_name) not in cte_bodies:
            body = _FILES[file_name].read_text(encoding="utf-8")
            for line in re.findall(r"^-- uses: (.+)$", body, re.MULTILINE):
                for dependency in line.split(", "):
                    add_cte(dependency)
            cte_bodies[alias or file_name] = body

    add_cte(query_name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {query_name}"
