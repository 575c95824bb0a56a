"""DuckDB SQL that states what a job returns, for checking the Spark jobs against.

Each statement lives in a ``.sql`` file named after the job, next to the
operator module that implements it, and reads the raw tables as views under
their own names (``ad_events``, ``mql_leads``, ...). Shared cleaning steps
are written once in ``_*.sql`` fragments and prefixed where a statement
names them in its first line (``-- uses: fragment, ...``).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"


def _fragment(name: str) -> str:
    return (SQL_DIR / f"_{name}.sql").read_text().strip().rstrip(",")


def statement(name: str, folder: Path = SQL_DIR) -> str:
    """The full statement for one job, with the fragments it uses as leading CTEs."""
    body = (folder / f"{name}.sql").read_text()
    first = body.splitlines()[0] if body else ""
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
        ctes = ",\n".join(_fragment(u) for u in uses)
        rest = body.split("\n", 1)[1].lstrip()
        if rest.lower().startswith("with "):
            return f"WITH {ctes},\n{rest[5:]}"
        return f"WITH {ctes}\n{rest}"
    return body


def statements(folder: Path = SQL_DIR) -> dict[str, str]:
    """Every job that has a statement in ``folder``, by job name."""
    return {p.stem: statement(p.stem, folder) for p in sorted(folder.glob("*.sql")) if not p.stem.startswith("_")}
