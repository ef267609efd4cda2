"""DuckDB statements of what the jobs compute, used to test the Spark plans.

Each ``.sql`` file in ``sql/`` states one relation over the source tables
``campaign_shard_0``, ``campaign_shard_1`` and ``campaign_updates``, or over
other relations: the lake rows, the raw table and the staged rows are always
available, and a first-line comment ``-- uses: a, b`` names further files it
reads.  ``statement(name)`` inlines every relation a file depends on as a
common table expression, giving one self-contained query.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")

# Relations every statement may read, in dependency order.
_BASES = ["ingested_campaigns", "raw_campaigns", "staged_campaigns"]


def text(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def uses(name: str) -> list[str]:
    """Relations beyond the bases that file ``name`` declares it reads."""
    first = text(name).splitlines()[0] if text(name) else ""
    if not first.startswith("-- uses:"):
        return []
    return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]


def _order(name: str, seen: list[str]) -> None:
    for dep in uses(name):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def statement(name: str) -> str:
    """A self-contained DuckDB query for relation ``name``."""
    body = text(name)
    if name in _BASES:
        bases = _BASES[: _BASES.index(name)]
        deps: list[str] = []
    else:
        bases = list(_BASES)
        deps = []
        _order(name, deps)
    ctes = [f"{b} AS ({text(b)})" for b in bases] + [f"{d} AS ({text(d)})" for d in deps]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM ({body}) AS result"


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
