"""Replay suppression and service metrics against plain-Python versions."""

import datetime as dt

import numpy as np
import pyarrow.parquet as pq
import pytest

from marquee.operators import metrics
from marquee.plans import traffic
from tests import chat_model

TTL = dt.timedelta(minutes=30)


def _keyed(folder):
    out = {}
    for h in pq.read_table(f"{folder}/webhook_hits.parquet").to_pylist():
        o = chat_model.parse(h["body"])
        if o is not None:
            out.setdefault((h["channel"], o["update_id"]), []).append((h["received_at"], h["hit_id"]))
    return out


def _fixed(groups):
    res = {}
    for copies in groups.values():
        last = None
        for t, h in sorted(copies):
            if last is None or t > last[0] + TTL:
                last = (t, h)
                res[h] = (True, h)
            else:
                res[h] = (False, last[1])
    return res


def _sliding(groups):
    res = {}
    for copies in groups.values():
        prev, first = None, None
        for t, h in sorted(copies):
            if prev is None or t > prev + TTL:
                first = h
            res[h] = (first == h, first)
            prev = t
    return res


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_dedup_matches_model(spark, request, scale):
    folder = request.getfixturevalue(scale)
    groups = _keyed(folder)
    fixed = {r.hit_id: (r.accepted, r.reply_hit_id) for r in traffic.dedup_fixed_ttl_batch(spark, folder).collect()}
    sliding = {r.hit_id: (r.accepted, r.reply_hit_id) for r in traffic.dedup_sliding_ttl_batch(spark, folder).collect()}
    assert fixed == _fixed(groups)
    assert sliding == _sliding(groups)
    assert sum(not a for a, _ in fixed.values()) > 0


def _exact_metrics(folder):
    t = pq.read_table(f"{folder}/webhook_hits.parquet").to_pandas()
    t["minute"] = t.received_at.dt.floor("min")
    out = {}
    for m, g in t.groupby("minute"):
        d = np.sort(g.duration_ms.to_numpy())
        out[m.to_pydatetime()] = dict(
            requests=len(g), errors_4xx=int(g.status_code.between(400, 499).sum()),
            errors_5xx=int(g.status_code.between(500, 599).sum()),
            p50_ms=float(np.percentile(d, 50)), p90_ms=float(np.percentile(d, 90)),
            p99_ms=float(np.percentile(d, 99)), max_ms=float(d.max()), hosts=g.host.nunique(),
            sorted=d)
    return out


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_service_metrics(spark, request, scale):
    folder = request.getfixturevalue(scale)
    want = _exact_metrics(folder)
    got = {r.minute_start: r.asDict() for r in traffic.service_metrics_batch(spark, folder).collect()}
    assert set(got) == set(want)
    for m, w in want.items():
        for k in ["requests", "errors_4xx", "errors_5xx", "hosts"]:
            assert got[m][k] == w[k]
        for k in ["p50_ms", "p90_ms", "p99_ms", "max_ms"]:
            assert abs(got[m][k] - w[k]) < 1e-6
    approx = {r.minute_start: r for r in traffic.service_metrics_approx(spark, folder).collect()}
    for m, w in want.items():
        n, d = w["requests"], w["sorted"]
        for p, v in ((0.5, approx[m].p50_ms), (0.9, approx[m].p90_ms), (0.99, approx[m].p99_ms)):
            exact_rank = min(max(p * n, 1), n)
            ranks = [i + 1 for i, x in enumerate(d) if x == v]
            # Integer ranks cannot come closer than a whole rank to p*n in small minutes.
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1.0, 0.01 * n) + 1e-9
    # alarms: breaches over the exact metrics
    alarms = {(r.alarm, r.period_start): r.value for r in traffic.service_alarms_batch(spark, folder).collect()}
    exp = {}
    for m, w in want.items():
        if w["errors_5xx"] > 5:
            exp[("errors_5xx", m)] = w["errors_5xx"]
        prev = want.get(m - dt.timedelta(minutes=1))
        if w["p90_ms"] > 3000 and prev is not None and prev["p90_ms"] > 3000:
            exp[("latency_p90", m)] = w["p90_ms"]
    assert set(alarms) == set(exp)


def test_alarm_needs_consecutive_minutes(spark):
    t0 = dt.datetime(2024, 5, 1, 10, 0)
    rows = [(t0, 10, 0, 0, 4000.0), (t0 + dt.timedelta(minutes=2), 10, 0, 0, 4000.0),
            (t0 + dt.timedelta(minutes=3), 10, 0, 6, 4000.0)]
    m = spark.createDataFrame(rows, "minute_start timestamp_ntz, requests long, errors_4xx long, errors_5xx long, p90_ms double")
    out = sorted((r.alarm, r.period_start) for r in metrics.service_alarms(m).collect())
    assert out == [("errors_5xx", t0 + dt.timedelta(minutes=3)), ("latency_p90", t0 + dt.timedelta(minutes=3))]


def _log_entry(line):
    """An entry's fields by plain splitting; None for other lines."""
    parts = line.split('", "', 2)
    if len(parts) < 3 or not parts[0].startswith('{"time": "') or '", "msg": ' not in parts[2]:
        return None
    time, level = parts[0].removeprefix('{"time": "'), parts[1].removeprefix('level": "')
    logger, message = parts[2].removeprefix('logger": "').split('", "msg": ', 1)
    channel = duration = None
    if message.startswith('"webhook": "') and message.endswith("}"):
        channel, number = message.removeprefix('"webhook": "').removesuffix("}").split('", "duration_ms": ')
        duration = float(number)
    return dt.datetime.strptime(time, "%Y-%m-%d %H:%M:%S,%f"), level, logger, channel, duration


def test_log_entries_against_plain_splitting(spark, sf01):
    lines = pq.read_table(f"{sf01}/service_logs.parquet")["line"].to_pylist()
    want = [entry for entry in map(_log_entry, lines) if entry is not None]
    got = [tuple(r) for r in traffic.parse_request_logs(spark, sf01).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
