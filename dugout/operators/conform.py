"""Bringing tables from different feeds or batches to one set of column names.

* :func:`conform_columns`: rename, then keep the listed columns that exist (or those ending in
  a given suffix), so a column a feed lacks is skipped rather than an error.
* :func:`first_present`: the first of several alias names a table actually has, for columns
  that feeds name differently; none of them is an error.
* :func:`union_batches`: append batches by column name; a column some batches lack is NULL there.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

# Names the park column goes by in game tables, in order of preference.
STADIUM_ALIASES = ("Stadium_code", "s_code", "stadium", "stadium_code")


def first_present(df: DataFrame, candidates: Sequence[str], what: str = "column") -> str:
    """The first name in ``candidates`` that ``df`` has; ValueError when it has none."""
    for name in candidates:
        if name in df.columns:
            return name
    raise ValueError(f"no {what} among {list(candidates)}; columns are {df.columns}")


def conform_columns(df: DataFrame, renames: Mapping[str, str] | None = None, keep: Sequence[str] | None = None,
                    suffixes: Sequence[str] = ()) -> DataFrame:
    """Rename (absent source names are ignored), then keep the listed columns that exist.

    With ``suffixes``, columns ending in any of them are kept too, after the listed ones. Without
    ``keep`` or ``suffixes`` every column is kept.
    """
    present = {old: new for old, new in (renames or {}).items() if old in df.columns}
    out = df.withColumnsRenamed(present) if present else df
    if keep is None and not suffixes:
        return out
    chosen = [c for c in (keep or []) if c in out.columns]
    chosen += [c for c in out.columns if c not in chosen and any(c.endswith(s) for s in suffixes)]
    return out.select(*chosen)


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Append batches by column name; a column missing from a batch is NULL in its rows."""
    if not batches:
        raise ValueError("no batches to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
