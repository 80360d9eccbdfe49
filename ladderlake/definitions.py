"""Reference definitions of each query, in plain DuckDB SQL over the stored and landed tables.

The statements are in the ``sql`` folder next to each query's code. They are written for clarity, not
speed, and the tests validate the Spark jobs against them. ``{{name}}`` references another definition.
"""

import re
from pathlib import Path

SQL_DEFINITION_PATHS = {
    path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")
}


def load_sql_definition(name: str) -> str:
    """Load a SQL definition, recursively inlining its dependencies as subqueries."""
    sql = SQL_DEFINITION_PATHS[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
