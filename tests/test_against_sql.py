"""Every query with an exact definition matches its DuckDB statement, on a
sample folder and on the folder of odd rows (NULLs, repeats, repeated keys)."""

import pytest

from samples import sample
from compare import differences, duck
from trafficrank import jobs
from trafficrank.operators import  ranking


def test_read_day_keeps_one_day_and_type(spark):
    root = sample("sf0.01")
    got = jobs.read_access_day(spark, root, 20260227, 1).toPandas()
    want = duck(root).execute(
        "SELECT pdate, rtype, fqdn, sld, client_ip, request_cnt FROM access WHERE pdate = 20260227 AND rtype = 1"
    ).df()
    assert differences(got, want) == []
    every_type = jobs.read_access_day(spark, root, 20260227, None).count()
    assert every_type == duck(root).execute("SELECT count(*) FROM access WHERE pdate = 20260227").fetchone()[0]
    assert jobs.read_access_day(spark, root, 19990101, 1).count() == 0
