"""Start the daily ranking: ``spark-submit rank_day.py 2026 2 27 <tables> <outputs>``."""

from trafficrank.daily_job import main

if __name__ == "__main__":
    main()
