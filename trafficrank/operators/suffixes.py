"""Public-suffix rules and second-level domains.

The rule file is cleaned into (rule, kind) pairs.  A name's suffix is found
by exploding its label suffixes and joining them with the (small, size
checked) rule table: the longest matching normal or wildcard rule wins, an
exception rule overrides it with one label less, and with no match the last
label is the suffix.  The second-level domain is the suffix plus one label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficrank.functions.names import normal_name

# Rule tables larger than this are joined by shuffle instead of broadcast.
RULES_BROADCAST_LIMIT = 200_000
# Comment lines opening a named section of the rule file.
SECTION_PATTERN = r"===BEGIN (.+?)==="


def parse_suffix_rules(lines: DataFrame) -> DataFrame:
    """Clean raw rule lines into distinct (rule, kind) with label count,
    section and first line.  Columns: rule, kind, labels, section,
    first_line."""
    text = F.trim(F.col("rule"))
    raw = lines.select("line_no", text.alias("text"))
    comments = raw.where(F.col("text").startswith("//"))
    markers = comments.where(F.col("text").rlike(SECTION_PATTERN)).select(
        F.col("line_no").alias("marker_line"),
        F.regexp_extract("text", SECTION_PATTERN, 1).alias("section"),
    )
    body = raw.where((F.col("text") != "") & ~F.col("text").startswith("//")).select(
        "line_no", F.lower("text").alias("text")
    )
    kind = (
        F.when(F.col("text").startswith("!"), "exception")
        .when(F.col("text").startswith("*."), "wildcard")
        .otherwise("normal")
    )
    rule = F.when(F.col("text").startswith("!"), F.substring("text", 2, 1 << 20)).otherwise(F.col("text"))
    rules = body.select("line_no", rule.alias("rule"), kind.alias("kind"))
    # Each rule takes the section of the nearest earlier marker line.  The
    # markers are a handful of comment lines, checked before broadcast.
    side = F.broadcast(markers) if markers.count() <= RULES_BROADCAST_LIMIT else markers
    placed = rules.join(side, F.col("marker_line") < F.col("line_no"), "left").groupBy(
        "line_no", "rule", "kind"
    ).agg(F.max_by("section", "marker_line").alias("section"))
    first = placed.groupBy("rule", "kind").agg(
        F.min(F.struct("line_no", "section")).alias("first")
    )
    return first.select(
        "rule",
        "kind",
        F.size(F.split("rule", r"\.")).cast("int").alias("labels"),
        F.col("first.section").alias("section"),
        F.col("first.line_no").alias("first_line"),
    )


def _rule_keys(rules: DataFrame) -> DataFrame:
    """Rule text to match a name suffix with, and whether it is exact text
    (normal, exception) or a wildcard pattern."""
    return rules.select(
        F.col("rule").alias("key"),
        F.when(F.col("kind") == "wildcard", "wild").otherwise("exact").alias("match"),
        "kind",
    ).distinct()


def second_level_domains(names: DataFrame, rules: DataFrame, column: str = "fqdn") -> DataFrame:
    """Second-level domain of each distinct value of ``column``.

    Names are compared in normal form (trimmed, lower-cased, one trailing dot
    removed); an empty name or one with an empty label has no sld.
    Columns: <column>, sld."""
    distinct = names.select(F.col(column).alias("raw")).distinct()
    labels = F.split(normal_name("raw"), r"\.", -1)
    named = distinct.select("raw", labels.alias("labels")).withColumn("n", F.size("labels"))
    usable = ~F.exists("labels", lambda s: s == F.lit(""))

    def suffix(k):
        return F.array_join(F.slice("labels", -k, k), ".")

    keys = F.transform(
        F.sequence(F.lit(1), F.col("n")),
        lambda k: F.array(
            F.struct(k.alias("k"), suffix(k).alias("key"), F.lit("exact").alias("match")),
            F.struct(
                k.alias("k"),
                F.when(k >= 2, F.concat(F.lit("*."), suffix(k - 1))).alias("key"),
                F.lit("wild").alias("match"),
            ),
        ),
    )
    exploded = named.where(usable).select("raw", "n", F.explode(F.flatten(keys)).alias("c")).select(
        "raw", "n", "c.k", "c.key", "c.match"
    )
    lookup = _rule_keys(rules)
    side = F.broadcast(lookup) if lookup.count() <= RULES_BROADCAST_LIMIT else lookup
    matched = exploded.join(side, ["key", "match"], "left")
    per_name = matched.groupBy("raw", "n").agg(
        F.max(F.when(F.col("kind") == "exception", F.col("k"))).alias("exception_k"),
        F.max(F.when(F.col("kind").isin("normal", "wildcard"), F.col("k"))).alias("rule_k"),
    )
    suffix_len = F.when(F.col("exception_k").isNotNull(), F.col("exception_k") - 1).otherwise(
        F.coalesce(F.col("rule_k"), F.lit(1))
    )
    with_len = per_name.withColumn("s", suffix_len)
    slds = named.join(with_len.select("raw", "s"), "raw", "left").select(
        "raw",
        F.when(
            usable & F.col("s").isNotNull() & (F.col("n") > F.col("s")),
            F.array_join(F.slice("labels", -(F.col("s") + 1), F.col("s") + 1), "."),
        ).alias("sld"),
    )
    return slds.select(F.col("raw").alias(column), "sld")


def sld_mismatches(log: DataFrame, derived: DataFrame) -> DataFrame:
    """Logged (fqdn, sld) pairs whose sld differs from the rule-derived one
    (a missing derived value counts as different), with their row counts.
    Columns: fqdn, sld, derived, rows."""
    pairs = log.where(F.col("sld").isNotNull()).groupBy("fqdn", "sld").agg(F.count(F.lit(1)).alias("rows"))
    joined = pairs.join(derived.select("fqdn", F.col("sld").alias("derived")), "fqdn", "left")
    return joined.where(F.col("derived").isNull() | (F.col("derived") != F.col("sld"))).select(
        "fqdn", "sld", "derived", "rows"
    )


# DuckDB statement of the rule-file cleaning, used by the tests.
PARSE_RULES_SQL = """
WITH lines AS (SELECT line_no, trim(rule) AS text FROM suffix_rules),
markers AS (SELECT line_no, regexp_extract(text, '===BEGIN (.+?)===', 1) AS section FROM lines
            WHERE starts_with(text, '//') AND regexp_matches(text, '===BEGIN (.+?)===')),
body AS (SELECT line_no, lower(text) AS text FROM lines WHERE text <> '' AND NOT starts_with(text, '//')),
rules AS (
  SELECT line_no,
         CASE WHEN starts_with(text, '!') THEN substr(text, 2) ELSE text END AS rule,
         CASE WHEN starts_with(text, '!') THEN 'exception' WHEN starts_with(text, '*.') THEN 'wildcard' ELSE 'normal' END AS kind,
         (SELECT m.section FROM markers m WHERE m.line_no < body.line_no ORDER BY m.line_no DESC LIMIT 1) AS section
  FROM body
)
SELECT rule, kind, CAST(len(string_split(rule, '.')) AS INTEGER) AS labels,
       first(section ORDER BY line_no) AS section, min(line_no) AS first_line
FROM rules GROUP BY rule, kind"""

# DuckDB statement of the second-level domains of the logged names.
WITH_SLD_SQL = f"""
WITH parsed AS ({PARSE_RULES_SQL}),
names AS (SELECT DISTINCT fqdn FROM dns_requests),
labelled AS (
  SELECT fqdn, string_split(regexp_replace(lower(trim(fqdn)), '\\.$', ''), '.') AS labels FROM names
),
usable AS (SELECT fqdn, labels, len(labels) AS n FROM labelled WHERE NOT list_contains(labels, '')),
suffixes AS (
  SELECT fqdn, n, k, array_to_string(labels[n - k + 1:n], '.') AS suffix,
         CASE WHEN k >= 2 THEN '*.' || array_to_string(labels[n - k + 2:n], '.') END AS wild
  FROM (SELECT fqdn, labels, n, unnest(range(1, n + 1)) AS k FROM usable)
),
matched AS (
  SELECT s.fqdn,
         max(CASE WHEN p.kind = 'exception' THEN s.k END) AS exception_k,
         max(CASE WHEN p.kind IN ('normal', 'wildcard') THEN s.k END) AS rule_k
  FROM suffixes s LEFT JOIN parsed p
    ON (p.kind <> 'wildcard' AND p.rule = s.suffix) OR (p.kind = 'wildcard' AND p.rule = s.wild)
  GROUP BY s.fqdn
),
lengths AS (
  SELECT u.fqdn, u.labels, u.n,
         CASE WHEN m.exception_k IS NOT NULL THEN m.exception_k - 1 ELSE coalesce(m.rule_k, 1) END AS s
  FROM usable u JOIN matched m ON m.fqdn = u.fqdn
)
SELECT names.fqdn, CASE WHEN l.n > l.s THEN array_to_string(l.labels[l.n - l.s:l.n], '.') END AS sld
FROM names LEFT JOIN lengths l ON l.fqdn = names.fqdn"""

SLD_MISMATCH_SQL = f"""
WITH derived AS ({WITH_SLD_SQL})
SELECT r.fqdn, r.sld, d.sld AS derived, count(*) AS rows
FROM dns_requests r LEFT JOIN derived d ON d.fqdn = r.fqdn
WHERE r.sld IS NOT NULL AND (d.sld IS NULL OR d.sld <> r.sld)
GROUP BY r.fqdn, r.sld, d.sld"""
