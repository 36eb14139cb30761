"""Plain-SQL statements of what some reports return, for checking them with another engine.

Each ``.sql`` file beside a module's code states one report over the tables as
views named like the tables. Parameters are written ``$as_of``, ``$first``,
``$last`` and are filled in by ``statement``.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from string import Template

from ironledger.functions import periods as P

_FOLDERS = [Path(__file__).parent / "operators" / "sql", Path(__file__).parent / "plans" / "sql"]


def available() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))


def statement(name: str, as_of=None, period: str | None = None, **extra) -> str:
    """The SQL of report ``name`` with its parameters filled in."""
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            break
    else:
        raise KeyError(name)
    params: dict[str, object] = dict(extra)
    if as_of is not None:
        day = P.as_date(as_of)
        params["as_of"] = day.isoformat()
        if period in P.DAILY_PERIODS:
            first, last, days = P.day_range(day, period)
            params.update(first=first.isoformat(), last=last.isoformat(), days=days)
        m_first, m_last = P.month_range(day)
        p_first, _ = P.month_range(day, partial_first=True)
        params.update(month_first=m_first.isoformat(), month_last=m_last.isoformat(),
                      partial_first=p_first.isoformat(),
                      week_first=(day - dt.timedelta(days=6)).isoformat(),
                      month30_first=(day - dt.timedelta(days=29)).isoformat())
    return Template(path.read_text()).substitute(params)
