"""Reference queries in plain DuckDB SQL, used to validate Spark results on small datasets.

The reference query for a function `name` is `sql/name.sql` in the function's package. An `{other}`
placeholder expands to the library's query of that name, as a subquery.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{([a-z][a-z0-9_]*)\}")


def _expand_includes(path: Path) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql(match[1])})", path.read_text("utf-8")
    )


def load_sql(name: str) -> str:
    """Load the named SQL query with its includes expanded."""
    (path,) = Path(__file__).parent.glob(f"**/sql/{name}.sql")
    return _expand_includes(path)


def get_sql_specification(query_fn: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has none."""
    path = (
        Path(inspect.getfile(inspect.unwrap(query_fn))).parent
        / "sql"
        / f"{query_fn.__name__}.sql"
    )
    return _expand_includes(path) if path.is_file() else None
