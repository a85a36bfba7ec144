"""Registrations applied greedily, checked against a sequential model."""

import datetime as dt
import json

from curricula.operators import registry


def sequential(existing, batches):
    ids = {i for i, _ in existing}
    names = {n for _, n in existing}
    out = [(i, n, None) for i, n in existing]
    for b, _, payload in sorted(batches, key=lambda x: (x[1], x[0])):
        if payload is None:
            continue
        try:
            obj = json.loads(payload)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for k, v in obj.items():
            try:
                i = int(k)
            except ValueError:
                continue
            if i in ids or v in names:
                continue
            ids.add(i)
            names.add(v)
            out.append((i, v, b))
    return sorted(out, key=str)


def test_registration_rules(spark):
    t = dt.datetime(2026, 1, 1)
    existing = [(1, "Alpha University"), (2, "Beta")]
    # Made-up submissions covering taken ids and names, bad ids, repeated keys and bad JSON.
    batches = [
        (10, t + dt.timedelta(hours=3), '{"3": "Gamma", "3": "Gamma 2", " 4 ": "Delta", "x5": "Eps"}'),
        (11, t + dt.timedelta(hours=1), '{"1": "Taken id", "6": "Beta", "7": "beta", "1_0": "Ten"}'),
        (12, t + dt.timedelta(hours=2), '{"8": "Delta", "9": "Ni\\u00f8", "12.0": "Twelve", "": "Empty"}'),
        (13, t + dt.timedelta(hours=4), "not json"),
        (14, t + dt.timedelta(hours=5), None),
        (15, t + dt.timedelta(hours=6), "[1, 2]"),
        (16, t + dt.timedelta(hours=7), "{}"),
        (17, t + dt.timedelta(hours=8), '{"20": "Twenty"} trailing'),
        (18, t + dt.timedelta(hours=9), '{"-21": "Minus", "+22": "Plus", "23": "Gamma 2"}'),
    ]
    ex = spark.createDataFrame(existing, "id bigint, university string")
    regs = spark.createDataFrame(batches, "batch_id bigint, submitted_at timestamp, payload string")
    got = sorted((tuple(r) for r in registry.register_universities(ex, regs).collect()), key=str)
    assert got == sequential(existing, batches)
    assert (3, "Gamma 2", 10) in got and (7, "beta", 11) in got and (10, "Ten", 11) in got
