"""Streams with bounded state: rows land file by file, and the job stops and resumes."""

import datetime
import random
from collections import defaultdict

from aerograph.operators.graph import PropertyGraph
from aerograph.streaming import connections
from aerograph.streaming.daily import DailyDeliveries
from aerograph.streaming.late_files import MANIFEST, manifest_stream

ZERO = datetime.datetime(2026, 6, 1, tzinfo=datetime.timezone.utc)


def at(minutes):
    return None if minutes is None else ZERO + datetime.timedelta(minutes=minutes)


def land(spark, rows, schema, folder, chunks):
    """Write ``rows`` as ``chunks`` files in their order, and yield after each."""
    size = -(-len(rows) // chunks)
    for i in range(chunks):
        spark.createDataFrame(rows[i * size : (i + 1) * size], schema).coalesce(1).write.mode("append").parquet(folder)
        yield i


def test_flight_connections(spark, tmp_path):
    rng = random.Random(1)
    codes = ["SEA", "SEA", None, *"ABCD"]
    routes = [(i, rng.randrange(7), rng.choice([0, 0, 1, *range(8)]), rng.choice(["route", "route", "charter"])) for i in range(40)]
    flights = []
    for i in range(400):
        departs = rng.randrange(0, 4000, 15)
        arrives = rng.choice([None, departs - 15] + [departs + rng.randrange(15, 400, 15)] * 12)
        flights.append((i, rng.randrange(42), departs, arrives, departs + rng.choice([-1, 0, 5, 60, 360, 361, 2000])))
    flights += rng.sample(flights, 40) + [(400, 1, None, 30, 40)]
    flights.sort(key=lambda f: f[4])

    ends = {i: (s, d) for i, s, d, label in routes if label == "route" and d < 7}
    valid = {f for f in flights if f[1] in ends and f[2] is not None and f[3] is not None and f[3] > f[2] and 0 <= f[4] - f[2] <= 360}
    expected = set()
    for one in valid:
        for two in valid:
            (a, b), (b2, c) = ends[one[1]], ends[two[1]]
            if b == b2 and codes[c] == "SEA" and len({a, b, c}) == 3 and 45 <= two[2] - one[3] <= 360:
                expected.add((one[0], two[0], codes[a], codes[b], "SEA", at(one[2]), at(two[3])))

    v = spark.createDataFrame([(i, "airport", c) for i, c in enumerate(codes)] + [(7, "Airport", "SEA")], "id long, labelV string, code string")
    g = PropertyGraph(v, spark.createDataFrame(routes, "id long, src long, dst long, labelE string"))
    rows = [(i, r, at(d), at(a), at(got)) for i, r, d, a, got in flights]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for i in land(spark, rows, connections.FLIGHT, landing, 6):
        if i % 2:  # each start resumes with two new files, read one by one
            queries = connections.start(lambda: connections.flight_stream(spark, landing, max_files=1), g, out)
            for q in queries:
                q.awaitTermination()
    utc = lambda t: t.astimezone(datetime.timezone.utc)
    found = [(*r[:5], utc(r[5]), utc(r[6])) for r in spark.read.parquet(f"{out}/connections").collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 20
    late = [r["flight_id"] for r in spark.read.parquet(f"{out}/late").collect()]
    assert sorted(late) == sorted(f[0] for f in flights if f[2] is not None and f[4] - f[2] > 360)
    kept = [s["numRowsTotal"] for s in queries[0].lastProgress["stateOperators"]]
    assert len(kept) == 3 and max(kept) < len(valid) / 2  # flights that can't connect are forgotten


def test_daily_deliveries(spark, tmp_path):
    rng = random.Random(2)
    rows = []
    for i in range(120):
        exported = rng.choice([None] + [rng.randrange(0, 20 * 1440, 240)] * 15)
        lag = rng.choice([0, 5, 600, 2880, 2881, 9000, -300])
        rows.append((f"f{i}", exported, (exported or 0) + lag, "1", rng.choice([None, 10, 200])))
    rows.sort(key=lambda r: r[2])
    expected = defaultdict(lambda: [0, 0, 0])
    for _, exported, delivered, _, size in rows:
        if exported is not None:
            day = expected[at(exported).date()]
            if delivered - exported > 2880:
                day[2] += 1
            else:
                day[0] += 1
                day[1] += size or 0

    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    stamped = [(name, at(e), at(d), version, size) for name, e, d, version, size in rows]
    for i in land(spark, stamped, MANIFEST, landing, 4):
        if i % 2:
            job = DailyDeliveries(spark, state)
            job.start(manifest_stream(spark, landing, max_files=1), str(tmp_path / "checkpoint")).awaitTermination()
    days = lambda: {r[0]: list(r[1:]) for r in job.days().collect()}
    assert days() == expected
    assert job.late_files().count() == sum(d[2] for d in expected.values())
    # only days that a file can still be in time for are kept open
    assert job._open().where("day IS NOT NULL").count() <= 4
    # a batch that is repeated after a stop counts once
    last = job.tables.last()
    job.apply(spark.createDataFrame(stamped[90:], MANIFEST), last)
    assert days() == expected
