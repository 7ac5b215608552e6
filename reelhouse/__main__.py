"""Command line: run the weekly jobs or a backfill against a lakehouse root.

    python -m reelhouse weekly   --raw RAW_DIR --lake ROOT --delivery 2024-12-30
    python -m reelhouse backfill --raw RAW_DIR --lake ROOT
    python -m reelhouse report   --lake ROOT --by country --from 2010 --to 2015 --top 10
    python -m reelhouse stream   --landing ROOT --lake ROOT --feed movies [--every "5 minutes"]

``--raw`` is a folder of raw tables (one Parquet table per feed with ``file_date``), or
with ``--landing`` a folder of delivery folders holding the CSV and JSON feed files.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.curate import gold, transform_batch
from reelhouse.plans.ingest import ingest_batch
from reelhouse.plans.lakes import backfill
from reelhouse.plans.reports import report
from reelhouse.sources.deliveries import BronzeFolders, RawTables
from reelhouse.streaming.ingest_stream import catch_up, landing_stream, start_ingest
from reelhouse.workspace import Lakehouse


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one command."""
    parser = argparse.ArgumentParser(prog="reelhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("weekly", "backfill"):
        p = sub.add_parser(name)
        p.add_argument("--raw", required=True)
        p.add_argument("--landing", action="store_true", help="raw folder is in the landing layout")
        p.add_argument("--lake", required=True)
        p.add_argument("--environment", default="")
        if name == "weekly":
            p.add_argument("--delivery", required=True)
    st = sub.add_parser("stream")
    st.add_argument("--landing", required=True, help="root of the per-delivery landing folders")
    st.add_argument("--lake", required=True)
    st.add_argument("--feed", required=True, help="a growing feed, e.g. movies or movies_casts")
    st.add_argument("--every", help="processing-time trigger; without it, catch up and stop")
    st.add_argument("--environment", default="")
    r = sub.add_parser("report")
    r.add_argument("--lake", required=True)
    r.add_argument("--by", choices=["country", "company"], default="country")
    r.add_argument("--from", dest="year_from", type=int)
    r.add_argument("--to", dest="year_to", type=int)
    r.add_argument("--top", type=int, help="print so many rows")
    r.add_argument("--out", help="new folder to write the report to, as CSV")
    args = parser.parse_args(argv)
    if args.command == "report" and not (args.top or args.out):
        parser.error("a report needs --out for all rows or --top to print some")

    spark = SparkSession.builder.appName(f"reelhouse-{args.command}").getOrCreate()
    lake = Lakehouse(spark, args.lake, environment=getattr(args, "environment", ""))
    if args.command == "stream":
        stream = landing_stream(spark, args.landing, args.feed)
        checkpoint = lake.path("_streams", f"{args.feed}/checkpoint")
        if args.every:
            start_ingest(lake, args.feed, stream, checkpoint, available_now=False,
                         processing_time=args.every).awaitTermination()
        else:
            catch_up(lake, args.feed, stream, checkpoint)
        return
    if args.command == "report":
        rows = report(
            gold(lake, "results_movie"), args.by, years=(args.year_from, args.year_to), top=args.top
        )
        if args.out:
            rows.write.option("header", True).csv(args.out)
        else:
            rows.show(args.top, truncate=False)
        return
    source = BronzeFolders(spark, args.raw) if args.landing else RawTables(spark, args.raw)
    if args.command == "weekly":
        day = args.delivery  # one row per table
        ingest_batch(lake, source, day).where(F.col("file_date") == day).orderBy("table_name").show()
        curated = transform_batch(lake, day).where(F.coalesce("created_date", F.lit(day)) == day)
        curated.orderBy("table_name").show()
    else:
        backfill(lake, source)


if __name__ == "__main__":
    main()
