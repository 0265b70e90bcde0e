"""Suffix rules, second-level domains, name normal forms and address checks."""

import pytest

from samples import sample
from trafficrank import jobs
from trafficrank.functions.addresses import is_valid_ip
from trafficrank.operators.suffixes import parse_suffix_rules, second_level_domains
from trafficrank.sources.tables import read_table


def rules_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_no bigint, rule string")


def slds(spark, rule_lines, names):
    rules = parse_suffix_rules(rules_df(spark, rule_lines))
    df = spark.createDataFrame([(n,) for n in names], "fqdn string")
    return {r.fqdn: r.sld for r in second_level_domains(df, rules).collect()}


def test_second_level_domains_with_rules(spark):
    got = slds(
        spark,
        ["com", "uk", "co.uk", "*.ck", "!www.ck"],
        ["a.b.example.com", "www.shop.co.uk", "co.uk", "a.b.c.ck", "www.ck", "x.y.unlisted", "localhost"],
    )
    assert got == {
        "a.b.example.com": "example.com",
        "www.shop.co.uk": "shop.co.uk",
        "co.uk": None,
        "a.b.c.ck": "b.c.ck",
        "www.ck": "www.ck",
        "x.y.unlisted": "y.unlisted",
        "localhost": None,
    }


def test_second_level_domains_without_rules(spark):
    got = slds(spark, ["// nothing"], ["a.b.example.com", "www.shop.co.uk", "co.uk", "localhost"])
    assert got == {"a.b.example.com": "example.com", "www.shop.co.uk": "co.uk", "co.uk": "co.uk", "localhost": None}


def test_case_blanks_and_trailing_dot_do_not_matter(spark):
    rules = ["test", "*.cloud.test", "!www.cloud.test"]
    got = slds(spark, rules, ["www.q.t3.cloud.test", " WWW.Q.T3.Cloud.Test. ", "www.cloud.test", "", "a..test"])
    assert got["www.q.t3.cloud.test"] == "q.t3.cloud.test"
    assert got[" WWW.Q.T3.Cloud.Test. "] == "q.t3.cloud.test"
    assert got["www.cloud.test"] == "www.cloud.test"
    assert got[""] is None and got["a..test"] is None


def test_rule_file_cleaning(spark):
    lines = ["// header", "// ===BEGIN ONE===", " com ", "COM", "", "*.ck", "// ===END ONE===",
             "// ===BEGIN TWO===", "!www.ck", "com"]
    got = {(r.rule, r.kind): (r.labels, r.section, r.first_line) for r in parse_suffix_rules(rules_df(spark, lines)).collect()}
    assert got == {
        ("com", "normal"): (1, "ONE", 3),
        ("*.ck", "wildcard"): (2, "ONE", 6),
        ("www.ck", "exception"): (2, "TWO", 9),
    }


def _brute_force_sld(name, rules):
    """The suffix algorithm written out plainly, one name at a time."""
    norm = name.strip(" ").lower()
    if norm.endswith("."):
        norm = norm[:-1]
    labels = norm.split(".")
    if norm == "" or "" in labels:
        return None
    exact = {r for r, k in rules if k in ("normal", "wildcard")}
    exceptions = {r for r, k in rules if k == "exception"}
    best, exception = 0, None
    for k in range(1, len(labels) + 1):
        suffix = ".".join(labels[-k:])
        wild = "*." + ".".join(labels[-k + 1:]) if k >= 2 else None
        if suffix in exact or wild in exact:
            best = max(best, k)
        if suffix in exceptions:
            exception = k if exception is None else max(exception, k)
    length = exception - 1 if exception is not None else max(best, 1)
    return ".".join(labels[-(length + 1):]) if len(labels) > length else None


def test_with_sld_matches_plain_algorithm_on_traffic(spark):
    root = sample("sf0.01")
    rules = [(r.rule, r.kind) for r in jobs.parse_suffix_rules(spark, root).collect()]
    got = {r.fqdn: r.sld for r in jobs.with_sld(spark, root).collect()}
    names = {r.fqdn for r in read_table(spark, root, "dns_requests").select("fqdn").distinct().collect()}
    assert set(got) == names
    assert {n: _brute_force_sld(n, rules) for n in names} == got


@pytest.mark.parametrize(
    "addr, valid",
    [
        ("10.0.0.1", True), ("255.255.255.255", True), ("256.1.1.1", False), ("01.2.3.4", False),
        ("1.2.3", False), ("2001:db8:0:139::ccc0", True), ("::1", True), ("::", True),
        ("2001:db8::1:2:3:4:5", True), ("2001:db8:::1", False), ("1:2:3:4:5:6:7:8:9", False),
        ("::ffff:10.0.0.1", True), ("2001:DB8::A", True), ("g::1", False), ("not-an-address", False),
    ],
)
def test_address_validity(spark, addr, valid):
    assert spark.createDataFrame([(addr,)], "a string").select(is_valid_ip("a").alias("v")).first().v == valid
