"""Command line entry for scheduled runs.

    python -m claimwise refresh --zone s3a://lake --as-of 2025-01-01 --database claims_analytics
    python -m claimwise nightly --extracts claims=s3a://in/claims \\
        --extracts policies=s3a://in/policies --extracts customers=s3a://in/customers \\
        --zone s3a://lake --database claims_analytics

``refresh`` rebuilds ``<zone>/processed`` from ``<zone>/raw``; ``nightly``
lands the CSV extracts into ``<zone>/raw`` first and then registers and
previews the processed tables. Without ``--as-of`` the run uses today's date.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from claimwise.plans import pipeline
from claimwise.plans.catalog import register_tables
from claimwise.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m claimwise")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild the processed zone from the raw zone")
    refresh.add_argument("--zone", required=True, help="root holding raw/ and processed/")
    refresh.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    refresh.add_argument("--database", default=None,
                         help="also register the tables there and make the new files visible by name")
    nightly = sub.add_parser("nightly", help="land extracts, refresh, register and preview")
    nightly.add_argument("--extracts", action="append", required=True, metavar="ENTITY=PATH",
                         help="CSV folder per entity: claims, policies, customers")
    nightly.add_argument("--zone", required=True)
    nightly.add_argument("--database", required=True)
    nightly.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    return parser


def main(argv: list[str] | None = None) -> dict[str, str]:
    args = _parser().parse_args(argv)
    as_of = args.as_of or dt.date.today()
    spark = build_session(app_name=f"claimwise-{args.command}")
    if args.command == "refresh":
        paths = pipeline.run_pipeline(spark, args.zone, as_of)
        if args.database:
            register_tables(spark, args.database, paths)
    else:
        extracts = dict(item.split("=", 1) for item in args.extracts)
        paths = pipeline.nightly_full_refresh(spark, extracts, args.zone, args.database, as_of)
    print(json.dumps({"as_of": as_of.isoformat(), "tables": paths}))
    return paths


if __name__ == "__main__":
    main(sys.argv[1:])
