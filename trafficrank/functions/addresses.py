"""Client-address validity: dotted IPv4 or a standard IPv6 text form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal 0..255 without leading zeros.
_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_PATTERN = rf"^{_OCTET}(\.{_OCTET}){{3}}\z"

_H = "[0-9a-fA-F]{1,4}"
_V4 = rf"{_OCTET}(\.{_OCTET}){{3}}"
# RFC 4291 section 2.2 text forms: full, '::'-compressed, and with an
# embedded dotted IPv4 tail.
_IPV6_FORMS = [
    rf"({_H}:){{7}}{_H}",
    rf"({_H}:){{1,7}}:",
    rf"({_H}:){{1,6}}:{_H}",
    rf"({_H}:){{1,5}}(:{_H}){{1,2}}",
    rf"({_H}:){{1,4}}(:{_H}){{1,3}}",
    rf"({_H}:){{1,3}}(:{_H}){{1,4}}",
    rf"({_H}:){{1,2}}(:{_H}){{1,5}}",
    rf"{_H}:(:{_H}){{1,6}}",
    rf":((:{_H}){{1,7}}|:)",
    rf"({_H}:){{6}}{_V4}",
    rf"({_H}:){{1,5}}:{_V4}",
    rf"({_H}:){{1,4}}:{_H}:{_V4}",
    rf"({_H}:){{1,3}}(:{_H}){{1,2}}:{_V4}",
    rf"({_H}:){{1,2}}(:{_H}){{1,3}}:{_V4}",
    rf"{_H}:(:{_H}){{1,4}}:{_V4}",
    rf"::({_H}:){{0,5}}{_V4}",
]
IPV6_PATTERN = "^(" + "|".join(_IPV6_FORMS) + r")\z"


def is_valid_ip(addr: str | Column) -> Column:
    """True for a dotted IPv4 or standard IPv6 address text; NULL gives false."""
    a = F.col(addr) if isinstance(addr, str) else addr
    return F.coalesce(a.rlike(IPV4_PATTERN) | a.rlike(IPV6_PATTERN), F.lit(False))


def sql_valid_ip(col: str) -> str:
    """DuckDB text of ``is_valid_ip``."""
    v4 = IPV4_PATTERN[1:-2]
    v6 = IPV6_PATTERN[1:-2]
    return f"coalesce(regexp_full_match({col}, '{v4}') OR regexp_full_match({col}, '{v6}'), false)"
