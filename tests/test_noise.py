"""Generated events and injected faults, checked against a plain-Python recomputation."""

from __future__ import annotations

import hashlib
from collections import Counter

from trailmark.operators import noise


def draw(seed: int, salt: str, row_id: int) -> float:
    return int(hashlib.md5(f"{seed}:{salt}:{row_id}".encode()).hexdigest()[:8], 16) / 2**32


def test_generated_rows_match_python(spark):
    rows = noise.generate_events(spark, 200, seed=7, start="2024-01-01 10:00:00", seconds_apart=0.5).collect()
    assert [r.row_id for r in rows] == list(range(200))
    for r in rows:
        i = r.row_id
        assert r.event_id == str(100000 + int(draw(7, "event_id", i) * 900000))
        assert r.user_id == f"USR_{1000 + int(draw(7, 'user', i) * 9000)}"
        assert r.event_type == noise.EVENT_TYPES[int(draw(7, "event_type", i) * 4)]
        assert r.page_path == noise.PAGES[int(draw(7, "page", i) * 5)]
        assert r.device == noise.DEVICES[int(draw(7, "device", i) * 3)]
        assert 0.5 <= r.duration_seconds <= 45.0 and round(r.duration_seconds, 2) == r.duration_seconds
    assert rows[0].timestamp == "2024-01-01T10:00:00.000000+00:00"
    assert rows[3].timestamp == "2024-01-01T10:00:01.500000+00:00"


def test_draws_do_not_depend_on_partitioning(spark):
    one = noise.noisy_batches(noise.generate_events(spark, 3000, seed=3, partitions=1), seed=3)
    many = noise.noisy_batches(noise.generate_events(spark, 3000, seed=3, partitions=7), seed=3)
    assert Counter(map(tuple, one.collect())) == Counter(map(tuple, many.collect()))


def test_fault_rates_and_copies(spark):
    n = 20000
    rows = noise.noisy_batches(noise.generate_events(spark, n, seed=1), batch_size=20, seed=1).collect()
    by_id = Counter(r.row_id for r in rows)
    copies = [i for i, c in by_id.items() if c == 2]
    assert set(by_id.values()) <= {1, 2}
    assert sorted(copies) == [i for i in range(n) if draw(1, "duplicate", i) < 0.02]
    originals = {r.row_id: r for r in rows}
    null_users = sum(1 for r in originals.values() if r.user_id is None)
    upper = sum(1 for r in originals.values() if r.page_path != r.page_path.lower())
    assert null_users == sum(1 for i in range(n) if draw(1, "null_user", i) < 0.05)
    assert upper == sum(1 for i in range(n) if draw(1, "upper_path", i) < 0.05)
    assert 0.04 < null_users / n < 0.06 and 0.04 < upper / n < 0.06 and 0.015 < len(copies) / n < 0.025
    # A copy stays in its original's batch and batches hold 20 originals each.
    assert all(r.batch_no == r.row_id // 20 for r in rows)
    assert Counter(r.batch_no for r in originals.values()) == Counter({b: 20 for b in range(n // 20)})
    # Copies repeat their original exactly, faults included.
    pairs = Counter(tuple(r) for r in rows)
    assert sorted(r[0] for r, c in pairs.items() if c == 2) == sorted(copies)
