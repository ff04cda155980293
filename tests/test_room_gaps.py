"""Room gaps on a made-up hot room whose stays span many ranges, against a
brute-force walk over each room's stays in order."""

import datetime as dt
import random
from collections import defaultdict

from posada.plans.operations import room_gaps


def brute_force(stays):
    by_room = defaultdict(list)
    for rid, room, arr, dep in set(stays):
        by_room[room].append((arr, rid, dep))
    out = {}
    for room, rows in by_room.items():
        rows.sort()
        latest, gaps = None, []
        for arr, rid, dep in rows:
            if latest is not None:
                gaps.append((arr - latest).days)
            latest = dep if latest is None else max(latest, dep)
        out[room] = (len(rows), sum(g for g in gaps if g > 0), sum(1 for g in gaps if g < 0),
                     max(gaps) if gaps else None)
    return out


def test_hot_room_across_ranges(spark):
    rng = random.Random(7)
    base = dt.date(2023, 1, 1)
    stays = []
    for i in range(600):
        room = 1 if i < 400 else rng.randint(2, 30)
        arr = base + dt.timedelta(days=rng.randint(0, 700))
        stays.append((i, room, arr, arr + dt.timedelta(days=rng.randint(1, 20))))
    stays.append((5, 1, stays[5][2], stays[5][3]))  # a verbatim repeat counts once
    df = spark.createDataFrame(stays, "reservation_id long, room_id long, arrival_date date, departure_date date")
    got = {r.room_id: (r.stay_count, r.idle_nights, r.overlapping_starts, r.longest_gap)
           for r in room_gaps(df, ranges=24).collect()}
    assert got == brute_force(stays)


def test_overlaps_match_brute_force_across_buckets(spark):
    from itertools import combinations

    from posada.plans.quality import overlapping_bookings

    rng = random.Random(11)
    base = dt.date(2024, 1, 1)
    stays = []
    for i in range(160):
        arr = base + dt.timedelta(days=rng.randint(0, 120))
        stays.append((i, rng.randint(1, 4), arr, arr + dt.timedelta(days=rng.randint(1, 45))))
    stays.append((3, stays[3][1], stays[3][2], stays[3][3] + dt.timedelta(days=2)))  # a resent, changed version
    df = spark.createDataFrame(stays, "reservation_id long, room_id long, arrival_date date, departure_date date")
    expected = []
    for a, b in combinations(sorted(set(stays)), 2):
        if a[1] == b[1] and a[0] != b[0] and a[2] < b[3] and b[2] < a[3]:
            lo, hi = (a, b) if a[0] < b[0] else (b, a)
            expected.append((a[1], lo[0], hi[0], (min(a[3], b[3]) - max(a[2], b[2])).days))
    got = sorted(tuple(r) for r in overlapping_bookings(df, bucket_days=7).collect())
    assert got == sorted(expected)
