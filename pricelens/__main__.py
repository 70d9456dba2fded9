"""Command line: run a pipeline job over a folder of landed tables.

    python -m pricelens land /data/landed --raw /data/raw
    python -m pricelens monthly-refresh /data/landed
    python -m pricelens publish /data/landed
    python -m pricelens checks /data/landed
    python -m pricelens incremental /data/landed --delivery 202511

Runs against the Spark session that ``spark-submit`` provides (or a local one).
Exits with status 1 when the data checks fail, so a scheduler marks the run failed.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from pricelens.operators.quality import DataChecksFailed


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pricelens")
    parser.add_argument("job", choices=["land", "monthly-refresh", "publish", "checks", "incremental", "stream-prices",
                                        "stream-quotes", "export"])
    parser.add_argument("landed", help="folder holding price_rows, sheet_cells, fx_history and fx_quotes")
    parser.add_argument("--raw", help="folder of raw files to land (price CSVs, workbooks, rates/, quotes/)")
    parser.add_argument("--delivery", type=int, help="delivery month YYYYMM for the incremental refresh")
    parser.add_argument("--warehouse", help="warehouse root (default: the session's setting)")
    args = parser.parse_args(argv)
    if args.job == "land" and not args.raw:
        parser.error("land needs --raw")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    builder = SparkSession.builder.appName(f"pricelens-{args.job}")
    if args.warehouse:
        builder = builder.config("spark.pricelens.warehouse", args.warehouse)
    spark = builder.getOrCreate()
    from pricelens.plans import checks, landing, refresh
    from pricelens.streaming import fx_quotes, price_files
    try:
        if args.job == "land":
            print(landing.land(spark, args.raw, args.landed))
        elif args.job == "monthly-refresh":
            refresh.monthly_refresh(spark, args.landed, raise_on_failure=True).show(truncate=False)
        elif args.job == "publish":
            row = refresh.publish_if_valid(spark, args.landed).first()
            print(row.asDict())
            return 0 if row["published"] else 1
        elif args.job == "checks":
            checks.run_data_checks(spark, args.landed, raise_on_failure=True).show(truncate=False)
        elif args.job == "incremental":
            print(refresh.incremental_fact_refresh(spark, args.landed, args.delivery).count(), "fact rows refreshed")
        elif args.job == "stream-prices":
            print(price_files.stream_price_files(spark, args.landed).count(), "silver rows")
        elif args.job == "stream-quotes":
            print(fx_quotes.stream_fx_quotes(spark, args.landed).count(), "rate months")
        elif args.job == "export":
            print(refresh.export_gold_csv(spark, args.landed).count(), "rows exported")
    except DataChecksFailed as exc:
        logging.getLogger("pricelens").error("%s", exc)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
