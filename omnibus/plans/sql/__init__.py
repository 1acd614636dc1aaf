"""Reference SQL (DuckDB dialect) stating what some jobs return, for tests.

Each file is named for the job it restates and reads the input tables as views of the
same names.  A first line ``-- with: a, b`` makes the results of the files ``a.sql`` and
``b.sql`` available to it as named subqueries.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _expand(name: str, seen: tuple[str, ...] = ()) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- with:"):
        return text
    parts = [p.strip() for p in first[len("-- with:"):].split(",") if p.strip()]
    ctes = ",\n".join(f"{p} AS (\n{_expand(p, seen + (name,))}\n)" for p in parts if p not in seen)
    lines = text.splitlines()[1:]
    notes = [ln for ln in lines if ln.startswith("--")]
    body = "\n".join(ln for ln in lines if not ln.startswith("--")).strip()
    head = "\n".join(notes)
    if body.upper().startswith("WITH "):
        return f"{head}\nWITH {ctes},\n{body[5:]}"
    return f"{head}\nWITH {ctes}\n{body}"


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL, includes expanded."""
    return {p.stem: _expand(p.stem) for p in sorted(_HERE.glob("*.sql"))}
