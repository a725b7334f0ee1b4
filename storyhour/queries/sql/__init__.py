"""DuckDB reference SQL for the exact queries, written against the input tables.

The statements are not optimized for scale, which keeps them independent of the Spark code that the
tests compare them with. A ``$name`` placeholder in a file expands to the statement of that name.
"""

from __future__ import annotations

import re
from importlib.resources import files


def statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding placeholders into subqueries."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"({statement(match[1])})", template)
