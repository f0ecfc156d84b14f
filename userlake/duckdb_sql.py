"""DuckDB reference SQL that defines the expected result of each exact query.

The statements live in the ``sql`` directory of the query's package, read the input tables as views and
return timezone-naive UTC timestamps. The tests compare each query against its reference SQL.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively replacing each ``{{other}}`` with the contents of ``other.sql``."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: load_sql(match[1]),
        path.read_text(encoding="utf-8"),
    )
