"""Jobs that read times give the same rows whatever the session time zone."""

import os
import time

import pytest

from quarry.plans import access_log, membership, messages, visitors
from tests.compare import normalise
from tests.conftest import tables

os.environ["TZ"] = "UTC"
time.tzset()

JOBS = [
    access_log.hourly_hits,
    access_log.url_hits_per_day,
    access_log.sessions_per_client,
    access_log.status_per_hour,
    messages.stamp_messages,
    messages.latest_value_per_key,
    membership.node_uptime,
    membership.host_availability_per_day,
    membership.live_servers_per_hour,
    visitors.busiest_minute_per_client,
    visitors.visitor_retention,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_session_time_zone_does_not_change_results(spark, job):
    d = tables("odd")
    utc = normalise(job(spark, d).collect())
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = normalise(job(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == utc
