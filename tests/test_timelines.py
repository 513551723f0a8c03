"""Object time lines: against SQL over the log tables, and with a busy object cut into slices."""

import random

import pytest

from docweave.operators import timelines
from docweave.plans import log_queries

from compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_analyses_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(log_queries.object_directly_follows(spark, folder), folder, log_queries.OBJECT_DIRECTLY_FOLLOWS_SQL)
    columns = ["event_id", "obj_id", "event_unix", "priority", "status"]
    states = log_queries.object_state_at_event(spark, folder)
    assert_same(states.select(*columns), folder, f"SELECT {', '.join(columns)} FROM ({log_queries.OBJECT_STATE_AT_EVENT_SQL})")


@pytest.fixture(scope="module")
def events():
    """Made-up events: one object has most of them, many in the same second."""
    rnd = random.Random(6)
    return [(f"e{k:04d}", "hub" if k % 3 else f"o{k % 40}", "depot", rnd.choice("abc"), rnd.randint(0, 400)) for k in range(3000)]


def test_busy_object_follows(spark, events):
    linked = spark.createDataFrame(events, "event_id string, obj_id string, obj_type string, activity string, timestamp_unix long")
    expected, last = {}, {}
    for event, obj, _, activity, second in sorted(events, key=lambda e: (e[4], e[0])):
        if obj in last:
            pair = expected.setdefault((last[obj][0], activity), [0, set(), 0])
            pair[0] += 1
            pair[1].add(obj)
            pair[2] += second - last[obj][1]
        last[obj] = activity, second
    found = {(r.from_activity, r.to_activity): (r.n_pairs, r.n_objects, r.mean_seconds) for r in timelines.directly_follows(linked, 0.2).collect()}
    assert found == {k: (n, len(objects), pytest.approx(total / n)) for k, (n, objects, total) in expected.items()}
    assert sum(n for n, _, _ in found.values()) == len(events) - len(last)


def test_busy_object_states(spark, events):
    rnd = random.Random(7)
    seconds = {(obj, rnd.randint(-5, 400)) for obj in ("hub", "o0", "o3", "unseen") for _ in range(30)}
    changes = [(obj, t, rnd.choice([None, f"c{t}"]), rnd.choice([None, None, f"s{t}"])) for obj, t in sorted(seconds)]
    linked = spark.createDataFrame(events, "event_id string, obj_id string, obj_type string, activity string, timestamp_unix long")
    history = spark.createDataFrame(changes, "obj_id string, timestamp_unix long, colour string, size string")

    def value(obj, second, at):
        return next((c[at] for c in reversed(changes) if c[0] == obj and c[1] <= second and c[at] is not None), None)

    found = {tuple(r) for r in timelines.state_at_event(linked, history, 0.2).collect()}
    assert found == {(e, obj, t, value(obj, t, 2), value(obj, t, 3)) for e, obj, _, _, t in events}
    cut, busy = timelines.in_slices(linked, 0.2)
    assert busy.select("obj_id").distinct().count() == 1 and busy.groupBy("slice").count().agg({"count": "max"}).first()[0] < 100
