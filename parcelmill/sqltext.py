"""Load the reference SQL for the queries.

Each package keeps its statements in a ``sql`` folder, written in the DuckDB dialect against the
source table names. Jobs never run them: they document the expected results and are used by tests.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def find_sql_files() -> dict[str, Path]:
    """Return the paths of the library's SQL files, keyed by statement name."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("**/sql/*.sql"))}


def read_sql(path: Path) -> str:
    """Read a SQL file, recursively inlining each ``${name}`` reference as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{read_sql(find_sql_files()[match[1]])})",
        path.read_text(encoding="utf-8"),
    )
