"""The job wrapper shared by all plans."""

from __future__ import annotations

import functools
from pathlib import Path
import re

from fileledger.session import case_sensitive
from fileledger.sources.readers import Ledger, load_ledger


def ledger_job(fn):
    """Makes ``fn(ledger, **params)`` callable as ``job(spark, source, **params)``.

    The function over a ledger stays available as ``job.on(ledger, **params)``
    for callers that already hold DataFrames.
    """

    @functools.wraps(fn)
    def run(spark, source, *args, **params):
        return fn(load_ledger(spark, source), *args, **params)

    run.on = fn
    return run


def case_sensitive_job(fn):
    """``ledger_job`` for a result whose columns differ only in letter case. It belongs
    to a session that tells them apart, so that it can be stored."""
    job = ledger_job(fn)

    @functools.wraps(job)
    def run(spark, source, *args, **params):
        return job(case_sensitive(spark), source, *args, **params)

    return run


def sql_literal(value) -> str:
    """A value as a SQL literal (strings quoted, None as NULL)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("'", "''") + "'"


def reference_sql(name: str, folder: str = "plans", **params) -> str:
    """The reference SQL of query ``name`` (a ``.sql`` file beside the query's
    code, in the package folder ``folder``),
    with ``${param}`` placeholders replaced by SQL expressions.

    Values in ``params`` are SQL text; wrap plain values with :func:`sql_literal`.
    """
    text = (Path(__file__).parent.parent / folder / f"{name}.sql").read_text()

    def value(match):
        key = match.group(1)
        if key not in params:
            raise KeyError(f"{name}.sql needs parameter {key}")
        return str(params[key])

    return re.sub(r"\$\{(\w+)\}", value, text)


__all__ = ["Ledger", "case_sensitive_job", "ledger_job", "reference_sql", "sql_literal"]
