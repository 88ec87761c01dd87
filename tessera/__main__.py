"""Command line: run the whole flow, or one report, on a cluster or locally.

    python -m tessera flow --listing <landing listing parquet> --warehouse <root> --namespace sales
    python -m tessera report top_selling_suppliers --tables <folder of stored tables>

With ``spark-submit`` the session comes from the submit settings; run directly,
a local session is started.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    import os

    if os.environ.get("SPARK_SUBMIT_OPTS") or os.environ.get("PYSPARK_GATEWAY_PORT"):
        return SparkSession.builder.getOrCreate()
    from tessera.session import local_session

    return local_session()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    flow = sub.add_parser("flow", help="gated load of the landing zone into main, then the models in a sandbox stage")
    flow.add_argument("--listing", required=True, help="Parquet listing of the landing zone (path, size_bytes, modified_at)")
    flow.add_argument("--warehouse", required=True, help="storage root of the staged tables")
    flow.add_argument("--namespace", required=True, help="namespace of the tables, [a-z][a-z0-9_]*")
    flow.add_argument("--all-audits", action="store_true", help="gate on all three audits, not only null product keys")
    report = sub.add_parser("report", help="run one report over a folder of stored tables and print it")
    report.add_argument("name", help="report name, a function of tessera.jobs")
    report.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    report.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "flow":
        from tessera.plans import flows
        from tessera.plans.staging import Warehouse

        warehouse = Warehouse(spark, args.warehouse, args.namespace)
        gate = flows.full_gate if args.all_audits else flows.key_gate
        try:
            result = flows.medallion_flow(warehouse, spark.read.parquet(args.listing), gate=gate)
        except flows.AuditFailed as failed:
            print(f"load rejected, stage {failed.stage} kept: {failed.report}", file=sys.stderr)
            return 2
        result.show(truncate=False)
        return 0
    from tessera import jobs

    job = getattr(jobs, args.name, None)
    if job is None or args.name.startswith("_"):
        parser.error(f"unknown report {args.name!r}")
    job(spark, args.tables).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
