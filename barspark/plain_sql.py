"""Reference SQL implementations of the queries, in DuckDB's dialect.

They live in the ``sql`` directory next to each query's code. They favour obvious correctness over
performance, and the tests validate the Spark jobs against them. ``{{name}}`` includes another SQL file.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Return the SQL statement with all includes expanded. It reads from views named after the input tables."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: load_plain_sql(match[1]),
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
