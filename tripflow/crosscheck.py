"""DuckDB reference queries for validating results independently of the Spark code.

Each is stored as ``<query>.sql`` next to the query's module and reads views named after the tables
in a data directory. A ``$name`` placeholder expands to the contents of ``name.sql``; shared SQL
fragments are in ``functions`` and ``sources``.
"""

from pathlib import Path
from string import Template

_PACKAGE = Path(__file__).parent
_QUERY_FOLDERS = ("plans", "streaming")


class _StatementRegistry:
    """Look up the package's SQL files by name, recursively expanding ``$name`` placeholders."""

    def __init__(self) -> None:
        self._files = {path.stem: path for path in _PACKAGE.rglob("*.sql")}

    def __getitem__(self, name: str) -> str:
        return Template(
            self._files[name].read_text(encoding="utf-8").strip()
        ).substitute(self)


def load_duckdb_statements() -> dict[str, str]:
    """Return the expanded DuckDB SQL for each query that has one, keyed by query name."""
    registry = _StatementRegistry()
    query_names = sorted(
        path.stem
        for folder in _QUERY_FOLDERS
        for path in (_PACKAGE / folder).rglob("*.sql")
    )
    return {name: registry[name] for name in query_names}
