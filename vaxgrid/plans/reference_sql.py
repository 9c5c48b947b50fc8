"""Reference SQL (DuckDB dialect) stating what some queries return, for testing.

Each ``sql/<query>.sql`` file reads the registry tables as views under their own names.
Files starting with ``_`` are shared prefixes, spliced in where a query names them
as ``{current_documents}``, ``{provider_directory}``, ``{facility_names}`` or ``{dose_records}``;
``{<query>_body}`` splices in another query's SQL as a subquery.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _prefixes() -> dict[str, str]:
    return {p.stem[1:]: p.read_text() for p in SQL_DIR.glob("_*.sql")}


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    prefixes = _prefixes()
    out = {}
    for path in sorted(SQL_DIR.glob("[!_]*.sql")):
        text = path.read_text()
        for name, prefix in prefixes.items():
            text = text.replace("{" + name + "}", prefix)
        out[path.stem] = text
    # A query may read another query's result as a subquery: {<name>_body}.
    for name in out:
        for other, body in out.items():
            out[name] = out[name].replace("{" + other + "_body}", body)
    return out
