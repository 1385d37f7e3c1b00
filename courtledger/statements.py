"""DuckDB SQL reference implementations used to test the query results.

Each statement is stored in the `sql` folder of the package that defines its query. A `${name}`
placeholder expands to the statement with that name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


def render_sql(name: str) -> str:
    """Render the self-contained SQL for `name`. It expects views named after the feed's tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return _PLACEHOLDER.sub(lambda placeholder: render_sql(placeholder[1]), template)
