"""Reference SQL, in the DuckDB dialect, that defines the expected result of each query.

The statements are in each package's ``sql`` directory, one file per result. They favor clarity over
performance and are only suitable for small tables. Tests compare every query against its reference
statement. A statement can include another as a subquery with a ``${name}`` placeholder.
"""

import re
from importlib.resources import files

_PACKAGES = ("cursus.plans", "cursus.jobs", "cursus.streaming")


def specification(name: str) -> str:
    """Load the named SQL statement and expand its placeholders. Table names follow the model."""
    for package in _PACKAGES:
        path = files(package) / "sql" / f"{name}.sql"
        if path.is_file():
            sql = path.read_text(encoding="utf-8")
            return re.sub(
                r"\$\{(\w+)\}", lambda match: f"(\n{specification(match[1])})", sql
            )
    raise KeyError(name)
