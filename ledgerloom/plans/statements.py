"""Reference SQL defining each job's expected output, run in DuckDB against views named after the input tables.

The statements use straightforward joins and window functions and are not tuned for scale, so they serve as an
independent check on the jobs. A `${name}` placeholder expands to the statement with that name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Return the SQL for a job or shared subquery, with placeholders expanded recursively."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"({load_statement(match[1])})",
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
