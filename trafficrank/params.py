"""Parameters of the daily ranking, with the published method's constants."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RankingParams:
    """Knobs of the weighted Borda ranking.

    min_requests, min_clients: a name is a candidate when its daily totals
        reach both thresholds (inclusive).
    exclude: names containing this substring (reverse-DNS zones) never vote.
    rtype: record type kept from every rollup; None keeps all types.
    slots: ten-minute slots in a day, the divisor of active duration.
    depth: ballot positions that earn points; position i earns depth + 1 - i.
    mean_digits, score_digits: decimals kept when ordering preference means
        and scores, so values that are equal in exact arithmetic tie even
        when their floating-point forms differ in the last bit.
    top_n: length of the published top list.
    hot_ballot_rows: ballots longer than this are numbered with range
        partitioning instead of one window task per client.
    """

    min_requests: int = 15
    min_clients: int = 15
    exclude: str = ".arpa"
    rtype: int | None = 1
    slots: int = 144
    depth: int = 1000
    mean_digits: int = 12
    score_digits: int = 6
    top_n: int = 1_000_000
    hot_ballot_rows: int = 1_000_000
