"""Command line: run one pipeline job against a data root.

    python -m nutrispark staging   --data-root /data/raw
    python -m nutrispark warehouse --data-root /data/raw --run-ts 2025-01-01T00:00:00
    python -m nutrispark staging   --data-root /data/raw --document /data/foods.json
    python -m nutrispark refresh   --data-root /data/raw
    python -m nutrispark snapshot  --data-root /data/raw --label 20250101_000000
    python -m nutrispark graph     --data-root /data/raw [--per-source 50 --total 200]
    python -m nutrispark land      --data-root /data/raw
    python -m nutrispark land-document --data-root /data/raw --document /data/foods.json
    python -m nutrispark stream-products | stream-edits | stream-daily-counts | stream-category-stats

Tables are written under the session's ``spark.checkpoint.dir`` (see ``nutrispark.session``);
``--output`` chooses another folder for the job's main tables. Each job prints one line
per object it wrote with the object's row count.
"""

from __future__ import annotations

import argparse
import datetime as dt

from nutrispark.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="nutrispark", description=__doc__.split("\n")[0])
    p.add_argument("job", choices=["staging", "warehouse", "refresh", "snapshot", "graph", "land", "land-document", "stream-products", "stream-edits",
                                   "stream-daily-counts", "stream-category-stats"])
    p.add_argument("--data-root", required=True, help="folder holding the raw tables as <name>.parquet")
    p.add_argument("--document", default=None, help="staging, land-document: reference foods as a JSON document")
    p.add_argument("--label", default=None, help="snapshot: the stored version to print a sample of, as yyyyMMdd_HHmmss")
    p.add_argument("--output", default=None, help="folder for the job's tables (default: under spark.checkpoint.dir)")
    p.add_argument("--run-ts", default=None, help="run timestamp, ISO format (default: now, UTC)")
    p.add_argument("--off-cap", type=int, default=0, help="staging: keep only the first N product rows (0: all)")
    p.add_argument("--unit-aware", action="store_true", help="staging: unit-aware arithmetic")
    p.add_argument("--per-source", type=int, default=None, help="graph: sample this many rows per source")
    p.add_argument("--total", type=int, default=None, help="graph: cap the sample at this many rows (0: no cap)")
    p.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    return p


def main(argv: list[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.job == "land-document" and not args.document:
        parser.error("land-document needs --document")
    if args.job == "snapshot" and not args.label:
        parser.error("snapshot needs --label")
    run_ts = (dt.datetime.fromisoformat(args.run_ts) if args.run_ts
              else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0))
    spark = build_session(f"nutrispark-{args.job}", master=args.master)
    root = args.data_root
    if args.job == "staging":
        from nutrispark.plans.staging import run_staging, staged_root_for
        out = run_staging(spark, root, args.output or staged_root_for(spark, root), args.unit_aware, args.off_cap, args.document)
        print(f"enriched\t{out.count()}")
    elif args.job == "warehouse":
        from nutrispark.plans.warehouse import warehouse_full_run
        for r in warehouse_full_run(spark, root, run_ts, args.output).collect():
            print(f"{r.object}\t{r.rows}")
    elif args.job == "refresh":
        from nutrispark.plans.refresh import refresh_warehouse
        from nutrispark.session import published_dir
        for name, table in refresh_warehouse(spark, root, args.output or published_dir(spark, "warehouse"), run_ts).items():
            print(f"{name}\t{table.count()}")
    elif args.job == "snapshot":
        from nutrispark.plans.warehouse import read_snapshot
        from nutrispark.session import published_dir
        version = read_snapshot(spark, args.output or published_dir(spark, "snapshots"), args.label)
        version.show(truncate=False)
        print(f"{args.label}\t{version.count()}")
    elif args.job == "graph":
        from nutrispark.plans.graph import food_graph_full_run
        for r in food_graph_full_run(spark, root, run_ts, args.per_source, args.total, args.output).collect():
            print(f"{r.object}\t{r.rows}")
    elif args.job == "land":
        from nutrispark.plans.staging import land_raw_sources_query
        for r in land_raw_sources_query(spark, root, args.output).collect():
            print(f"{r.table}\t{r.rows}")
    elif args.job == "land-document":
        from nutrispark.sources.raw import land_usda_document
        print(f"usda_foods\t{land_usda_document(spark, args.document, root).count()}")
    else:
        from nutrispark.streaming import jobs
        run = {"stream-products": jobs.stream_clean_off_products, "stream-edits": jobs.stream_apply_off_edits,
               "stream-daily-counts": jobs.stream_daily_edit_counts,
               "stream-category-stats": jobs.stream_category_stats}[args.job]
        print(f"{args.job}\t{run(spark, root, args.output).count()}")
    spark.stop()


if __name__ == "__main__":
    main()
