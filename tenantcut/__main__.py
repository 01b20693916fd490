"""Command line: ``python -m tenantcut split-tenant|split-all|tenant-copy|tenant-delta|store-by-order ...`` (or through spark-submit).

Examples::

    python -m tenantcut split-tenant --snapshot /data/crm --out /data/out/zarya \\
        --tenant "Zarya Optics" --app zarya
    python -m tenantcut split-all --snapshot /data/crm --out /data/out/all \\
        --tenant "Zarya Optics=zarya" --tenant "Maru Eyewear=maru"
    python -m tenantcut split-all --snapshot /data/crm --out /data/out/all    # every typed tenant
    python -m tenantcut split-all --share-rows --snapshot /data/crm --out /data/out/all    # shared rows are stored once
    python -m tenantcut tenant-copy --from /data/out/all --tenant "Zarya Optics" --out /data/out/zarya
    python -m tenantcut tenant-delta --snapshot /data/crm-today --copy /data/out/zarya --out /data/out/zarya-delta
    python -m tenantcut store-by-order --snapshot /data/crm --database crm --buckets 2000

``--full`` migrates the complete 73-table database instead of the twelve-table snapshot.  The further
tables are read from the CRM's bulk export if it is there, else one by one.
Rerunning ``split-all`` with the same output folder resumes: finished tenants are skipped.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tenantcut.jobs import crm, runs
from tenantcut.jobs.delta import run_tenant_delta
from tenantcut.presets.retail_crm import SNAPSHOT
from tenantcut.session import configure


def _pairs(values: list[str]) -> tuple[list[str], dict[str, str]]:
    names, apps = [], {}
    for v in values:
        name, _, app = v.partition("=")
        names.append(name)
        if app:
            apps[name] = app
    return names, apps


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="tenantcut", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    one = sub.add_parser("split-tenant", help="write one tenant's dataset")
    one.add_argument("--tenant", required=True)
    one.add_argument("--app", help="application name (default: the tenant name)")
    many = sub.add_parser("split-all", help="write many tenants' datasets in one job")
    many.add_argument("--tenant", action="append", default=[], help="NAME or NAME=APP; repeatable; default every typed tenant")
    many.add_argument("--share-rows", action="store_true", help="store rows that tenants see alike once")
    taken = sub.add_parser("tenant-copy", help="write one tenant's dataset out of the output of split-all")
    taken.add_argument("--from", dest="all_dir", required=True, help="output folder of split-all")
    taken.add_argument("--tenant", required=True)
    taken.add_argument("--out", required=True, help="new output folder")
    delta = sub.add_parser("tenant-delta", help="write what changed since a tenant's dataset was written")
    delta.add_argument("--copy", required=True, help="output folder of an earlier split-tenant")
    store = sub.add_parser("store-by-order", help="store the 73 tables in the catalogue so that order lines are pruned without a shuffle")
    store.add_argument("--database", required=True, help="database of the catalogue; its tables must not exist yet")
    store.add_argument("--buckets", type=int, required=True, help="at least the number of shuffle partitions")
    for sp in (one, many, delta, store):
        sp.add_argument(
            "--snapshot", required=True, help="folder with one <table>.parquet per table, or catalog:DATABASE"
        )
        sp.add_argument(
            "--table", action="append", default=[], metavar="NAME=STORED", help="a table that is stored under another name"
        )
    for sp in (one, many, delta):
        sp.add_argument("--out", required=True, help="new output folder")
    for sp in (one, many):
        sp.add_argument("--full", action="store_true", help="use the complete 73-table manifest")
    args = p.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"tenantcut {args.command}").getOrCreate())
    stored_as = dict(x.split("=", 1) for x in getattr(args, "table", ()))
    if args.command == "store-by-order":
        crm.store_by_order(spark, args.snapshot, args.database, args.buckets, stored_as)
        return 0
    if args.command == "split-tenant":
        names = args.tenant, args.app or args.tenant, args.out
        if args.full:
            report = crm.full_migration(spark, args.snapshot, *names, stored_as=stored_as)
        else:
            report = runs.run_split_tenant(spark, args.snapshot, SNAPSHOT, *names, stored_as=stored_as)
    elif args.command == "tenant-copy":
        report = runs.write_tenant_from_all(spark, args.all_dir, args.tenant, args.out)
    elif args.command == "tenant-delta":
        changes = run_tenant_delta(spark, args.snapshot, SNAPSHOT, args.copy, args.out, stored_as=stored_as)
        report = changes.groupBy("table_name", "change").count()
    else:
        names, apps = _pairs(args.tenant)
        if args.full:
            report = crm.full_split_all(spark, args.snapshot, names or None, apps, args.out, stored_as, args.share_rows)
        else:
            report = runs.run_split_all(
                spark, args.snapshot, SNAPSHOT, names or None, apps, args.out, stored_as=stored_as, share_rows=args.share_rows
            )
        for row in spark.read.schema("tenant string").parquet(f"{args.out}/{runs.LEFT_OUT}").collect():
            print(f"left out, because its type is unknown: {row.tenant!r}")
    report.orderBy(*report.columns[:2]).show(report.count(), truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
