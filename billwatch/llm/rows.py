"""Keys for rows whose id may be null or repeated, and names that cannot clash."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ["_key1", "_key2"]


def with_row_key(df: DataFrame, *columns: str) -> DataFrame:
    """Add a 128-bit key over ``columns`` (all, if none is named), never null.

    Rows that are equal in those columns, nulls included, share a key; others do not.
    """
    names = list(columns) or df.columns
    nulls = F.concat(*[F.col(f"`{c}`").isNull().cast("int").cast("string") for c in names])
    values: list[Column] = [F.col(f"`{c}`") for c in names]
    return df.withColumns({KEYS[0]: F.xxhash64(nulls, *values), KEYS[1]: F.xxhash64(F.lit(1), *values, nulls)})


def keeps_columns(*parameters: str, fixed: Sequence[str] = ()) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Let a job on a table use any column names inside, whatever other columns the table has.

    The job sees the columns that its ``parameters`` name and the ``fixed`` ones.  All others are
    numbered on the way in and get their names back on the way out.  A column that has the
    name of one that the job adds is replaced.
    """

    def wrap(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        signature = inspect.signature(job)

        @wraps(job)
        def run(df: DataFrame, *args, **kwargs) -> DataFrame:
            given = signature.bind(df, *args, **kwargs)
            given.apply_defaults()
            used = {given.arguments[p] for p in parameters} | set(fixed)
            inside = {c: c if c in used else f"_given{i}" for i, c in enumerate(df.columns)}
            names = {v: k for k, v in inside.items()}
            out = job(df.select(*[F.col(f"`{c}`").alias(n) for c, n in inside.items()]), *args, **kwargs)
            added = set(out.columns) - names.keys()
            return out.select(*[F.col(f"`{c}`").alias(names.get(c, c)) for c in out.columns if names.get(c) not in added])
        return run
    return wrap
