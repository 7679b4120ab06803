"""Reference SQL kept beside the jobs, one ``<query>.sql`` file per query.

Each file is an independent DuckDB statement of what a query returns, over
the raw tables registered as views under their own names.  The tests run
both and compare; the jobs never use these files.  ``{name}`` in a file stands
for the statement of another query.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql_texts() -> dict[str, str]:
    """Query name to its reference SQL text."""
    texts = {}
    if os.path.isdir(SQL_DIR):
        for name in sorted(os.listdir(SQL_DIR)):
            if name.endswith(".sql"):
                with open(os.path.join(SQL_DIR, name), encoding="utf-8") as handle:
                    texts[name[:-4]] = handle.read()

    def whole(text: str) -> str:
        return re.sub(r"\{([a-z_]+)\}", lambda found: f"(\n{whole(texts[found[1]])}\n)", text)

    return {name: whole(text) for name, text in texts.items()}
