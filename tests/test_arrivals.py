"""Record lateness with offset ranges, against a brute-force scan."""

import datetime
import random

import pytest

from reviewlake.operators import arrivals


def test_lateness_across_ranges_matches_brute_force(spark):
    rng = random.Random(11)
    base = datetime.datetime(2024, 1, 1)
    rows = []
    for partition in (0, 1):
        offset = 0
        for i in range(60):
            offset += rng.randrange(1, 4)
            # Made-up producer times: mostly increasing, some records hours behind.
            delay = rng.choice([0, 0, 0, 7200, 30])
            ts = base + datetime.timedelta(seconds=i * 60 - delay)
            rows.append(("reviews", partition, offset, ts))
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    got = {(r.partition, r.offset): r.lateness_seconds
           for r in arrivals.record_lateness(df, offsets_per_range=7).collect()}
    for partition in (0, 1):
        mine = sorted((o, t) for _, p, o, t in rows if p == partition)
        latest = None
        for offset, ts in mine:
            expected = None if latest is None else (latest - ts).total_seconds()
            assert got[(partition, offset)] == pytest.approx(expected) if expected is not None \
                else got[(partition, offset)] is None
            latest = ts if latest is None else max(latest, ts)
    summary = {r.partition: r for r in arrivals.late_arrivals(df, 3600, 7).collect()}
    for partition in (0, 1):
        late = [v for (p, _), v in got.items() if p == partition and v is not None and v > 3600]
        assert summary[partition].late_records == len(late)
        assert summary[partition].records == 60
