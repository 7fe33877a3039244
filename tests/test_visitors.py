"""Visitor jobs on a folder of log files with invented clients."""

import os
from datetime import datetime, timedelta

import pytest

from quarry.plans import visitors

START = datetime(2025, 3, 10, 8)


def line(client: str, seconds: float, url: str = "/") -> str:
    time = (START + timedelta(seconds=seconds)).strftime("%d/%m/%Y:%H:%M:%S")
    return f"{client} - - {time} +0000 GET {url} HTTP/1.1 200 10 - Browser"


@pytest.fixture()
def folder(scratch_dir):
    def write(lines: list[str]) -> str:
        os.makedirs(f"{scratch_dir}/access_log_lines")
        with open(f"{scratch_dir}/access_log_lines/access-2025-03-10.log", "w") as f:
            f.write("\n".join(lines) + "\n")
        return scratch_dir

    return write


def test_programs_are_told_by_speed_hours_and_steadiness(spark, folder):
    pauses = [40, 7, 300, 65, 1200, 15, 33, 90, 8, 500] * 3
    person = [line("person", sum(pauses[:i])) for i in range(len(pauses))]
    fast = [line("fast", i // 2) for i in range(60)]
    slow_twins = [line("twins", 3600 * 24 * i) for i in range(3) for _ in range(2)]
    restless = [line("restless", 3600 * i + 700 * (i % 4)) for i in range(16)]
    steady = [line("steady", 300 * i + i % 3) for i in range(30)]
    tables = folder(person + fast + slow_twins + restless + steady + [line("once", 5), "broken line"])
    found = {r.client: r for r in visitors.automated_clients(spark, tables).collect()}
    assert {c for c, r in found.items() if r.automated} == {"fast", "restless", "steady"}
    assert set(found) == {"person", "fast", "twins", "restless", "steady", "once"}
    assert (found["fast"].requests, found["fast"].busiest_minute, found["restless"].hours_a_day) == (60, 60, 16)
    assert found["once"].pause_spread is None and found["steady"].pause_spread < 0.01


def test_busiest_minute_crosses_minutes_and_takes_the_earliest(spark, folder):
    tables = folder([line("a", s) for s in (0, 50, 70, 109, 110, 500, 510, 520, 559)])
    rows = visitors.busiest_minute_per_client(spark, tables).selectExpr("client", "requests", "unix_timestamp(started_at) AS t").collect()
    start = int((START - datetime(1970, 1, 1)).total_seconds())
    assert [tuple(r) for r in rows] == [("a", 4, start + 500)]


def test_moves_cross_half_hours_but_not_long_pauses(spark, folder):
    visits = [(0, "/a"), (1799, "/b"), (1799 + 1800, "/c"), (1799 + 1800 + 1801, "/d"), (5401, "/d"), (5402, "/a"), (5403, "/b")]
    tables = folder([line("x", s, url) for s, url in visits] + [line("y", 10, "/a"), line("y", 11, "/c")])
    moves = {(r.from_url, r.to_url): (r.moves, r.share) for r in visitors.page_transitions(spark, tables).collect()}
    assert moves == {("/a", "/b"): (2, 2 / 3), ("/a", "/c"): (1, 1 / 3), ("/b", "/c"): (1, 1.0), ("/d", "/a"): (1, 1.0)}


def test_empty_log(spark, folder):
    tables = folder(["no request"])
    for job in (visitors.automated_clients, visitors.busiest_minute_per_client, visitors.page_transitions, visitors.visitor_retention):
        assert job(spark, tables).collect() == []
