"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each ``sql/<job>.sql`` file holds the final query of one job. Unless it starts
with ``-- standalone``, it runs after the shared definitions in
``sql/star_records.sql`` (landings, flat records, kept records, dimensions and
fact); a body starting with ``,`` adds further definitions first, and
``{other_job}`` stands for the statement of another job. The SQL reads
the landed tables as views named launch_feed, page_log and deletion_request.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_PRELUDE = "star_records"


def reference_sql(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    if name == _PRELUDE or not path.exists():
        return None
    body = path.read_text()
    if body.lstrip().startswith("-- standalone"):
        return body
    body = re.sub(r"\{(\w+)\}", lambda m: (SQL_DIR / f"{m[1]}.sql").read_text(), body)
    prelude = (SQL_DIR / f"{_PRELUDE}.sql").read_text().rstrip()
    return f"{prelude}\n{body}"


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != _PRELUDE)
