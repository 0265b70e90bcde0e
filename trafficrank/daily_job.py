"""The daily ranking as a command:

    spark-submit rank_day.py 2026 2 27 hdfs:///dns hdfs:///rank [--overwrite]

Ranks one calendar day from the rollup tables in the first folder and publishes
every output under the second.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trafficrank.plans.daily import day_number, run_daily


def arguments(args: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Rank the domains of one day.")
    for name in ("year", "month", "day"):
        parser.add_argument(name, type=int)
    parser.add_argument("in_root", help="folder of the tables trends, access and interval_access")
    parser.add_argument("out_root", help="folder for the ranking and its stages")
    parser.add_argument("--overwrite", action="store_true", help="replace the day if it was ranked before")
    found = parser.parse_args(args)
    try:
        day_number(found.year, found.month, found.day)
    except ValueError as error:
        parser.error(str(error))
    return found


def main(args: Sequence[str] | None = None) -> None:
    found = arguments(args)
    spark = SparkSession.builder.appName("daily-ranking").getOrCreate()
    mode = "overwrite" if found.overwrite else "errorifexists"
    run_daily(spark, found.year, found.month, found.day, found.in_root, found.out_root, mode=mode)


if __name__ == "__main__":
    main()
