"""Column contracts of the input tables.

Each table lists the columns a job needs and their types.  Inputs may carry
extra columns; readers select the listed ones and fail early, naming the
table, when one is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DNS_REQUESTS = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("collector_id", T.IntegerType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("fqdn", T.StringType()),
        T.StructField("sld", T.StringType()),
        T.StructField("rtype", T.IntegerType()),
        T.StructField("request_cnt", T.LongType()),
    ]
)

ACCESS = T.StructType(
    [
        T.StructField("pdate", T.IntegerType()),
        T.StructField("rtype", T.IntegerType()),
        T.StructField("fqdn", T.StringType()),
        T.StructField("sld", T.StringType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("request_cnt", T.LongType()),
    ]
)

INTERVAL_ACCESS = T.StructType(
    [
        T.StructField("pdate", T.IntegerType()),
        T.StructField("pnum", T.IntegerType()),
        T.StructField("rtype", T.IntegerType()),
        T.StructField("fqdn", T.StringType()),
        T.StructField("client_ip", T.StringType()),
    ]
)

TRENDS = T.StructType(
    [
        T.StructField("pdate", T.IntegerType()),
        T.StructField("collector_id", T.IntegerType()),
        T.StructField("rtype", T.IntegerType()),
        T.StructField("fqdn", T.StringType()),
        T.StructField("request_cnt", T.LongType()),
        T.StructField("client_cnt", T.LongType()),
    ]
)

SUFFIX_RULES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("rule", T.StringType())]
)

BLOCKLIST = T.StructType(
    [
        T.StructField("domain", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

EXTERNAL_LISTS = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("list_date", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("domain", T.StringType()),
    ]
)

SCORE_HISTORY = T.StructType(
    [
        T.StructField("pdate", T.IntegerType()),
        T.StructField("domain", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("request_cnt", T.LongType()),
        T.StructField("client_cnt", T.LongType()),
    ]
)

PANEL_REQUESTS = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("fqdn", T.StringType()),
        T.StructField("rtype", T.IntegerType()),
        T.StructField("request_cnt", T.LongType()),
    ]
)

NAME_LABELS = T.StructType(
    [
        T.StructField("fqdn", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("labelled_at", T.TimestampType()),
    ]
)

CLIENT_LABELS = T.StructType(
    [
        T.StructField("client_ip", T.StringType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("labelled_at", T.TimestampType()),
    ]
)

TABLES = {
    "dns_requests": DNS_REQUESTS,
    "access": ACCESS,
    "interval_access": INTERVAL_ACCESS,
    "trends": TRENDS,
    "suffix_rules": SUFFIX_RULES,
    "blocklist": BLOCKLIST,
    "external_lists": EXTERNAL_LISTS,
    "score_history": SCORE_HISTORY,
    "panel_requests": PANEL_REQUESTS,
    "name_labels": NAME_LABELS,
    "client_labels": CLIENT_LABELS,
}

RANKING = T.StructType(
    [
        T.StructField("pdate", T.IntegerType()),
        T.StructField("domain", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("rank", T.LongType()),
    ]
)


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the schema's columns, cast to its types; fail on a missing one."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"table {table} lacks required columns: {', '.join(missing)}")
    return df.select(
        *[
            (F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )
