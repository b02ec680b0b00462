"""Reference SQL specifications for job outputs.

The ``sql/`` folder next to a job defines its expected result in DuckDB SQL, written for clarity rather than
scalability. The tests compare each job's output against its reference query.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_spec_names() -> list[str]:
    return sorted(path.stem for path in _PACKAGE_DIR.rglob("*.sql"))


def load_spec_sql(name: str) -> str:
    """Load ``name.sql``, recursively inlining each ``{{other}}`` reference as a subquery."""
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_spec_sql(match[1])})",
        path.read_text(encoding="utf-8"),
    )
