"""Reference DuckDB SQL that defines each query's expected result from the source tables.

Each package keeps its reference queries in its ``sql`` folder, and the tests compare the Spark jobs
against them. A ``${name}`` placeholder expands to the shared subquery in ``_name.sql``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_specifications(root: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Return the expanded queries from the ``sql`` folders under ``root``, keyed by file stem."""
    subquery_paths = {
        path.stem[1:]: path
        for folder in (_PACKAGE_DIR, root)
        for path in folder.glob("*/sql/_*.sql")
    }

    def render_sql(path: Path) -> str:
        return re.sub(
            r"\$\{(\w+)\}",
            lambda match: f"(\n{render_sql(subquery_paths[match[1]])})",
            path.read_text("utf-8"),
        )

    return {
        path.stem: render_sql(path) for path in sorted(root.glob("*/sql/[!_]*.sql"))
    }
