"""Physical plans: filters and column pruning reach the scan, no Python
runs in the ranking, and no step funnels a whole day into one partition."""

from samples import sample
from trafficrank import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_and_type_filters_reach_the_scan(spark):
    text = plan(jobs.read_access_day(spark, sample("sf0.01"), 20260227, 1))
    assert "PushedFilters:" in text and "EqualTo(pdate,20260227)" in text
    assert "EqualTo(rtype,1)" in text


def test_only_needed_columns_are_read(spark):
    text = plan(jobs.approx_distinct_clients_per_domain(spark, sample("sf0.01")))
    assert "ReadSchema: struct<ts:timestamp,client_ip:string,fqdn:string>" in text


def test_ranking_runs_without_python_and_single_partitions(spark):
    st = jobs._stages(spark, sample("sf0.01"))
    for df in (st.preferences, st.weights, st.ballots, st.scores, st.ranking):
        text = plan(df)
        assert "PythonUDF" not in text and "EvalPython" not in text
        assert "SinglePartition" not in text


def test_top_names_limit_groups_before_the_shuffle(spark):
    text = plan(jobs.top_names_per_sld(spark, sample("sf0.01")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_candidates_are_found_once_for_all_steps(spark):
    st = jobs._stages(spark, sample("sf0.01"))
    assert "Exchange" not in plan(st.candidates) and "FileScan parquet" in plan(st.candidates)
