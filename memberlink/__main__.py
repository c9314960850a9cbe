"""Command line: run one adjudication over a folder of tables and write its outputs.

    python -m memberlink \\
        --tables s3://bucket/extract --out s3://bucket/adjudication/2026-10-01 --guarded

The session is created (or reused) with the settings the jobs are planned
for; on a cluster, ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from memberlink.plans import jobs
from memberlink.policy import AS_WRITTEN, GUARDED
from memberlink.session import build_session


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="memberlink", description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder holding one <table>.parquet per input table")
    parser.add_argument("--out", required=True, help="folder for the lists and further outputs")
    parser.add_argument("--guarded", action="store_true", help="never match on missing or blank values")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat, default=None,
                        help="run time, e.g. '2026-10-01 12:00:00' (default: now)")
    parser.add_argument("--sources", default=None, help="SQL LIKE pattern of source databases to read")
    tenants = parser.add_mutually_exclusive_group()
    tenants.add_argument("--databases", default=None,
                         help="JSON file of JDBC addresses by source name, to read tenant tables from instead of --tables")
    tenants.add_argument("--all-databases", action="store_true", help="also cover the databases onboarded last")
    parser.add_argument("--audits", action="store_true", help="also write both missed-duplicate audits")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> dict[str, int]:
    args = parse_args(argv)
    policy = GUARDED if args.guarded else AS_WRITTEN
    if args.sources:
        policy = policy.with_options(source_pattern=args.sources)
    spark = build_session()
    as_of = args.as_of or dt.datetime.now()
    if args.databases:
        with open(args.databases) as file:
            run = jobs.run_over_databases(spark, args.tables, json.load(file), policy, as_of)
    else:
        plan = jobs.run_with_onboarded if args.all_databases else jobs.run
        run = plan(spark, args.tables, policy, as_of)
    outcomes = jobs.run_and_write(run, args.out, with_audits=args.audits)
    counts = {row["outcome"]: row["count"] for row in outcomes.groupBy("outcome").count().collect()}
    print(json.dumps({"out": args.out, "policy": policy.name, "pairs_per_outcome": counts}))
    return counts


if __name__ == "__main__":
    main()
