"""Rank internet domains from passive-DNS traffic with a weighted Borda vote.

Every step is a DataFrame-to-DataFrame function built from Spark's own
operators.  Each client address ranks the names it requested (its ballot),
each client gets a voting weight from the volume and diversity of its
traffic, and a weighted Borda count merges the ballots into one ranking per
day.  Around that core sit the rollups that build the daily tables from a raw
request log, data-quality checks, suffix-rule handling, streaming ingestion
and the reports that compare and explain rankings.
"""

from trafficrank.params import RankingParams

__all__ = ["RankingParams"]
