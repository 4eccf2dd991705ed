"""Command line: run one job over a folder of ledger tables.

    python -m fileledger JOB SOURCE [--param name=value ...] [--out PATH] [--show N]

JOB is ``module.function`` under ``fileledger.plans`` (for example
``listings.inbound_listing``) or ``streaming.<job>``. Results are written as
Parquet to ``--out``, or ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from fileledger.session import ledger_session


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="fileledger")
    parser.add_argument("job")
    parser.add_argument("source")
    parser.add_argument("--param", action="append", default=[])
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    module_name, func_name = args.job.rsplit(".", 1)
    package = "fileledger.streaming.jobs" if module_name == "streaming" else f"fileledger.plans.{module_name}"
    job = getattr(importlib.import_module(package), func_name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = ledger_session(master=args.master)
    df = job(spark, args.source, **{k: _value(v) if k not in ("user_key", "secret", "issuer") else v
                                     for k, v in params.items()})
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
