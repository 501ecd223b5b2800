"""Topic queries checked against the same logic written in plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from landfall.plans import readings as R
from tests.helpers import assert_same, python_readings

UTC = dt.timezone.utc
FIELDS = ["device_id", "temperature", "humidity", "timestamp", "lat", "lon"]


@pytest.fixture(scope="module")
def py_sf(spark, sf01):
    return python_readings(spark, sf01)


@pytest.fixture(scope="module")
def py_odd(spark, odd):
    return python_readings(spark, odd)


@pytest.fixture(params=["sf0.01", "odd"])
def case(request, sf01, odd, py_sf, py_odd):
    return (sf01, py_sf) if request.param == "sf0.01" else (odd, py_odd)


def utc(ts: dt.datetime) -> dt.datetime:
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


def day_of(ts) -> dt.date:
    return utc(ts).date()


def strict_day(text):
    if text is None or len(text) != 8 or not text.isdigit():
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


def present(v):
    return v is not None and not (isinstance(v, float) and math.isnan(v))


def test_decode_matches_python(spark, case):
    data, py = case
    assert_same(R.decode_topic_payload(spark, data), py)


def test_corrupt_flag_marks_malformed_only(spark):
    # Made-up payloads covering each decoding rule.
    payloads = [
        ('{"device_id": 7, "temperature": 21.5}', False), ('{"device_id": "7"}', True),
        ('{"device_id": 7.5}', True), ('{"device_id": 99999999999}', True),
        ('{"location": "here"}', True), ('{"location": {"lat": "x", "lon": 1}}', True),
        ('{"device_id": 7', True), ("plain text", True), ('[{"device_id": 7}]', True),
        ("null", True), ("", False), (None, False), ('{"device_id": 7} trailing', False),
        ('{"DEVICE_ID": 7}', False), ('{"device_id": null}', False), ('{"timestamp": 20260301}', False),
        ('{"temperature": 21}', False),
    ]
    rows = [(None, None if p is None else bytearray(p.encode()), "iot_data", 0, i,
             dt.datetime(2026, 3, 1, tzinfo=UTC), 0) for i, (p, _) in enumerate(payloads)]
    env = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                      "timestamp timestamp, timestampType int")
    got = {r["offset"]: r["corrupt"] for r in R.decode(env, corrupt_column="corrupt").collect()}
    for i, (p, malformed) in enumerate(payloads):
        assert (got[i] == p) if malformed else (got[i] is None), p


def test_payload_text_replaces_invalid_utf8(spark, case):
    data, py = case
    want = [{"partition": r["partition"], "offset": r["offset"],
             "value_text": None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace")}
            for r in py]
    assert_same(R.payload_text(spark, data), want)


def test_stamp_reading_day(spark, case):
    data, py = case
    want = [{"partition": r["partition"], "offset": r["offset"],
             "dt": day_of(r["arrival"]).strftime("%Y%m%d"), "payload_day": r["timestamp"]} for r in py]
    assert_same(R.stamp_reading_day(spark, data), want)


def test_late_readings(spark, case):
    data, py = case
    want = []
    for r in py:
        rd, ad = strict_day(r["timestamp"]), day_of(r["arrival"])
        if rd is not None and rd < ad:
            want.append({"partition": r["partition"], "offset": r["offset"], "device_id": r["device_id"],
                         "reading_day": rd, "arrival_day": ad, "days_late": (ad - rd).days})
    assert_same(R.late_readings(spark, data), want)


def test_payload_quality_counts(spark, case):
    data, py = case
    agg = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in py:
        a = agg[day_of(r["arrival"])]
        a[0] += 1
        nulls = sum(r[f] is None for f in FIELDS)
        if r["value"] is None or len(r["value"]) == 0:
            a[1] += 1
        elif nulls == 6:
            a[2] += 1
        elif nulls:
            a[3] += 1
        else:
            a[4] += 1
    want = [dict(day=d, messages=a[0], empty_payloads=a[1], undecodable=a[2], partial=a[3], complete=a[4])
            for d, a in agg.items()]
    assert_same(R.payload_quality_counts(spark, data), want)


def test_quarantine_splits_every_message_once(spark, case, scratch):
    data, py = case
    got = R.quarantine_bad_messages(spark, data, root=scratch)
    landed = spark.read.parquet(f"{scratch}/landed")
    assert landed.count() == len(py)
    reasons = {(r["partition"], r["offset"]): r["reason"] for r in got.collect()}
    for r in py:
        empty = r["value"] is None or len(r["value"]) == 0
        if empty:
            assert reasons[(r["partition"], r["offset"])] == "empty"
        elif r["device_id"] is not None and (r["partition"], r["offset"]) in reasons:
            assert reasons[(r["partition"], r["offset"])] == "malformed"
        elif r["device_id"] is None:
            assert reasons[(r["partition"], r["offset"])] in ("malformed", "no_device")


ENVELOPE = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
            "timestampType int")


def _topic_of(spark, folder, values):
    """A made-up topic of one partition holding ``(value, arrival)`` in offset order."""
    rows = [(None, value, "iot_data", 0, i, at, 0) for i, (value, at) in enumerate(values)]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{folder}/iot_messages.parquet")
    return folder


def test_quarantine_reasons_and_texts(spark, scratch):
    # Made-up payloads, good and corrupted on purpose.
    at = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    good = b'{"device_id": 7, "temperature": 21.5, "humidity": 60.0, "timestamp": "20260301"}'
    cases = [(good, None), (None, "empty"), (b"", "empty"), (b"plain text", "malformed"),
             (b'{"device_id": 7, "temp', "malformed"), (b'{"temperature": 21.5}', "no_device"), (b"{}", "no_device")]
    data = _topic_of(spark, f"{scratch}/in", [(value, at) for value, _ in cases])
    got = {r["offset"]: (r["reason"], r["value_text"])
           for r in R.quarantine_bad_messages(spark, data, root=f"{scratch}/out").collect()}
    assert got == {i: (reason, None if value is None else value.decode())
                   for i, (value, reason) in enumerate(cases) if reason}


def test_retry_rate_counts_repeats_on_their_own_day(spark, scratch):
    first, second = (dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc) for day in (1, 2))
    values = [(b"a", first), (b"a", first), (b"b", first), (None, first), (None, first), (b"a", second), (b"c", second)]
    got = R.retry_rate_per_day(spark, _topic_of(spark, scratch, values)).collect()
    assert {r["day"].day: (r["messages"], r["retries"], r["retry_share"]) for r in got} == {
        1: (5, 1, 0.2), 2: (2, 1, 0.5)}


def test_offline_alerts_follow_silent_days(spark, scratch):
    def at(day, hour):
        return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)
    values = [(b'{"device_id": 1}', at(1, 12)), (b'{"device_id": 1}', at(3, 20)), (b'{"device_id": 2}', at(4, 23))]
    got = R.device_offline_alerts(spark, _topic_of(spark, scratch, values)).collect()
    assert sorted((r["device_id"], r["day"].day, r["silent_hours"]) for r in got) == [
        (1, 1, 12.0), (1, 2, 36.0), (1, 4, 28.0)]


def test_dedup_keeps_lowest_offset(spark, case):
    data, py = case
    first = {}
    keep = []
    for r in py:
        if r["value"] is None:
            keep.append(r)
            continue
        k = (r["partition"], bytes(r["value"]))
        if k not in first or r["offset"] < first[k]["offset"]:
            first[k] = r
    keep += list(first.values())
    want = [{"partition": r["partition"], "offset": r["offset"],
             "value_text": None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace")}
            for r in keep]
    assert_same(R.dedup_repeated_messages(spark, data), want)


def test_offset_window(spark, case):
    data, py = case
    by_part = collections.defaultdict(list)
    for r in py:
        by_part[r["partition"]].append(r["offset"])
    parts = sorted(by_part)
    p0 = parts[0]
    offs = sorted(by_part[p0])
    mid = offs[len(offs) // 2]
    ranges = {p0: (offs[0] + 1, mid)}
    if len(parts) > 1:
        ranges[parts[1]] = ("earliest", "latest")
    if len(parts) > 2:
        ranges[parts[2]] = (max(by_part[parts[2]]) + 10, "latest")
    want = [r for r in py if r["partition"] not in ranges or (
        (ranges[r["partition"]][0] == "earliest" or r["offset"] >= ranges[r["partition"]][0])
        and (ranges[r["partition"]][1] == "latest" or r["offset"] < ranges[r["partition"]][1]))]
    assert_same(R.backfill_offset_window(spark, data, ranges), want)


def test_validate_reading_ranges(spark, case):
    data, py = case

    def out(v, lo, hi):
        return v is not None and (math.isnan(v) or v < lo or v > hi)
    want = []
    for r in py:
        if r["device_id"] is None:
            continue
        flags = dict(temperature_out=out(r["temperature"], 20, 30), humidity_out=out(r["humidity"], 50, 80),
                     location_out=out(r["lat"], -90, 90) or out(r["lon"], -180, 180),
                     day_invalid=strict_day(r["timestamp"]) is None)
        if any(flags.values()):
            want.append({"partition": r["partition"], "offset": r["offset"], "device_id": r["device_id"],
                         **flags})
    assert_same(R.validate_reading_ranges(spark, data), want)


def _readings(py):
    return [r for r in py if r["device_id"] is not None]


def test_device_daily_stats(spark, case):
    data, py = case
    groups = collections.defaultdict(list)
    for r in _readings(py):
        d = strict_day(r["timestamp"])
        if d is not None:
            groups[(r["device_id"], d)].append(r)
    want = []
    for (dev, d), rs in groups.items():
        t = [r["temperature"] for r in rs if present(r["temperature"])]
        h = [r["humidity"] for r in rs if present(r["humidity"])]
        want.append(dict(device_id=dev, day=d, readings=len(rs), avg_temperature=sum(t) / len(t) if t else None,
                         min_temperature=min(t) if t else None, max_temperature=max(t) if t else None,
                         avg_humidity=sum(h) / len(h) if h else None))
    assert_same(R.device_daily_stats(spark, data), want)


def _hour(ts):
    u = utc(ts)
    return u.replace(minute=0, second=0, microsecond=0)


def test_device_hourly_counts(spark, case):
    data, py = case
    groups = collections.defaultdict(list)
    for r in _readings(py):
        groups[(r["device_id"], _hour(r["arrival"]))].append(r)
    want = []
    for (dev, h), rs in groups.items():
        t = [r["temperature"] for r in rs if present(r["temperature"])]
        want.append(dict(device_id=dev, window_start=h, window_end=h + dt.timedelta(hours=1), readings=len(rs),
                         avg_temperature=sum(t) / len(t) if t else None))
    assert_same(R.device_hourly_counts(spark, data), want)


def test_device_sliding_window_avg(spark, case):
    data, py = case
    groups = collections.defaultdict(list)
    for r in _readings(py):
        u = utc(r["arrival"])
        epoch = int(u.timestamp() * 1_000_000)
        slot = epoch // (900 * 1_000_000)
        for k in range(4):
            start = dt.datetime.fromtimestamp((slot - k) * 900, UTC)
            groups[(r["device_id"], start)].append(r)
    want = []
    for (dev, s), rs in groups.items():
        t = [r["temperature"] for r in rs if present(r["temperature"])]
        h = [r["humidity"] for r in rs if present(r["humidity"])]
        want.append(dict(device_id=dev, window_start=s, window_end=s + dt.timedelta(hours=1), readings=len(rs),
                         avg_temperature=sum(t) / len(t) if t else None, avg_humidity=sum(h) / len(h) if h else None))
    assert_same(R.device_sliding_window_avg(spark, data), want)


def _by_device(py):
    out = collections.defaultdict(list)
    for r in _readings(py):
        out[r["device_id"]].append(r)
    return out


def test_device_session_windows(spark, case):
    data, py = case
    want = []
    gap = dt.timedelta(minutes=30)
    for dev, rs in _by_device(py).items():
        ts = sorted(utc(r["arrival"]) for r in rs)
        start, last, n = ts[0], ts[0], 0
        for t in ts:
            if t - last >= gap:
                want.append(dict(device_id=dev, session_start=start, session_end=last + gap, readings=n))
                start, n = t, 0
            last, n = t, n + 1
        want.append(dict(device_id=dev, session_start=start, session_end=last + gap, readings=n))
    assert_same(R.device_session_windows(spark, data), want)


def test_device_silence_gaps(spark, case):
    data, py = case
    want = []
    for dev, rs in _by_device(py).items():
        ts = sorted(utc(r["arrival"]) for r in rs)
        for a, b in zip(ts, ts[1:]):
            if b - a > dt.timedelta(hours=6):
                want.append(dict(device_id=dev, gap_start=a, gap_end=b,
                                 gap_seconds=int((b - a).total_seconds() // 1)))
    assert_same(R.device_silence_gaps(spark, data), want)


def test_device_latest_reading(spark, case):
    data, py = case
    want = []
    for dev, rs in _by_device(py).items():
        r = max(rs, key=lambda x: (utc(x["arrival"]), x["partition"], x["offset"]))
        want.append(dict(device_id=dev, last_seen=r["arrival"], partition=r["partition"], offset=r["offset"],
                         **{f: r[f] for f in FIELDS[1:]}))
    assert_same(R.device_latest_reading(spark, data), want)


def test_temperature_spikes(spark, case):
    data, py = case
    want = []
    for dev, rs in _by_device(py).items():
        rs = [r for r in rs if present(r["temperature"])]
        if len(rs) < 2:
            continue
        t = [r["temperature"] for r in rs]
        mean = sum(t) / len(t)
        sd = math.sqrt(sum((x - mean) ** 2 for x in t) / len(t))
        if sd == 0:
            continue
        for r in rs:
            if abs(r["temperature"] - mean) > 3 * sd:
                want.append(dict(partition=r["partition"], offset=r["offset"], device_id=dev,
                                 temperature=r["temperature"], device_mean=mean, device_stddev=sd,
                                 z=(r["temperature"] - mean) / sd))
    assert_same(R.temperature_spike_readings(spark, data), want)


def test_correlation_and_trend(spark, case):
    data, py = case
    corr = {r["device_id"]: r for r in R.device_temp_humidity_correlation(spark, data).collect()}
    trend = {r["device_id"]: r for r in R.device_temperature_trend(spark, data).collect()}
    origin = dt.datetime(2026, 3, 1, tzinfo=UTC)
    for dev, rs in _by_device(py).items():
        pairs = [(r["temperature"], r["humidity"]) for r in rs
                 if present(r["temperature"]) and present(r["humidity"])]
        assert corr[dev]["pairs"] == len(pairs)
        if len(pairs) >= 2:
            mx = sum(p[0] for p in pairs) / len(pairs)
            my = sum(p[1] for p in pairs) / len(pairs)
            sxy = sum((a - mx) * (b - my) for a, b in pairs)
            sxx = sum((a - mx) ** 2 for a, _ in pairs)
            syy = sum((b - my) ** 2 for _, b in pairs)
            if sxx > 0 and syy > 0:
                assert corr[dev]["correlation"] == pytest.approx(sxy / math.sqrt(sxx * syy), abs=1e-9)
        pts = [((utc(r["arrival"]) - origin).total_seconds() / 86400, r["temperature"]) for r in rs
               if present(r["temperature"])]
        if pts:
            assert trend[dev]["points"] == len(pts)
        if len(pts) >= 2:
            mx = sum(p[0] for p in pts) / len(pts)
            my = sum(p[1] for p in pts) / len(pts)
            sxx = sum((a - mx) ** 2 for a, _ in pts)
            if sxx > 0:
                slope = sum((a - mx) * (b - my) for a, b in pts) / sxx
                assert trend[dev]["slope_per_day"] == pytest.approx(slope, rel=1e-6, abs=1e-9)
                assert trend[dev]["intercept"] == pytest.approx(my - slope * mx, rel=1e-6, abs=1e-6)


def test_top_devices_and_hot_share(spark, case):
    data, py = case
    per_day = collections.defaultdict(collections.Counter)
    totals = collections.Counter()
    for r in py:
        d = day_of(r["arrival"])
        totals[d] += 1
        if r["device_id"] is not None:
            per_day[d][r["device_id"]] += 1
    want_top = []
    for d, c in per_day.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want_top += [dict(day=d, rank=i + 1, device_id=k, readings=v) for i, (k, v) in enumerate(ranked)]
    assert_same(R.top_devices_per_day(spark, data), want_top)
    want_hot = []
    for d, n in totals.items():
        c = per_day.get(d)
        if c:
            k, v = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[0]
            want_hot.append(dict(day=d, messages=n, top_device_id=k, top_device_messages=v, top_share=v / n))
        else:
            want_hot.append(dict(day=d, messages=n, top_device_id=None, top_device_messages=None, top_share=None))
    assert_same(R.hot_device_share_per_day(spark, data), want_hot)


def test_geo_grid(spark, case):
    data, py = case
    cells = collections.defaultdict(list)
    for r in _readings(py):
        la, lo = r["lat"], r["lon"]
        if present(la) and present(lo) and -90 <= la <= 90 and -180 <= lo <= 180:
            cells[(min(math.floor(la / 10) * 10, 80), min(math.floor(lo / 10) * 10, 170))].append(r["device_id"])
    want = [dict(cell_lat=a, cell_lon=b, readings=len(v), devices=len(set(v))) for (a, b), v in cells.items()]
    assert_same(R.reading_geo_grid_counts(spark, data), want)


def test_approximations_within_bounds(spark, case):
    data, py = case
    rs = _readings(py)
    per_day = collections.defaultdict(set)
    msgs = collections.Counter()
    for r in py:
        d = day_of(r["arrival"])
        msgs[d] += 1
        if r["device_id"] is not None:
            per_day[d].add(r["device_id"])
    for row in R.approx_distinct_devices_per_day(spark, data).collect():
        assert row["messages"] == msgs[row["day"]]
        exact = len(per_day[row["day"]])
        assert abs(row["approx_devices"] - exact) <= 0.1 * exact
    counts = collections.Counter(r["device_id"] for r in rs)
    n = len(rs)
    got = {r["device_id"]: r["est_readings"] for r in R.approx_heavy_hitter_devices(spark, data).collect()}
    for dev, c in counts.items():
        if c >= 0.01 * n:
            assert dev in got and abs(got[dev] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert dev not in got
    temps = collections.defaultdict(list)
    for r in rs:
        if present(r["temperature"]):
            temps[r["device_id"]].append(r["temperature"])
    for row in R.approx_temperature_quantiles(spark, data).collect():
        t = sorted(temps[row["device_id"]])
        assert row["readings"] == len(t)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * len(t))
            ranks = [i + 1 for i, v in enumerate(t) if v == row[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(t), (row, q)


def test_stratified_sample(spark, case):
    data, py = case
    counts = collections.Counter(r["device_id"] for r in _readings(py))
    got = R.sample_readings_per_device(spark, data).collect()
    keys = [(r["partition"], r["offset"]) for r in got]
    assert len(keys) == len(set(keys))
    per = collections.Counter(r["device_id"] for r in got)
    assert per == {d: -(-n // 100) for d, n in counts.items()}
    valid = {(r["partition"], r["offset"]): r["device_id"] for r in _readings(py)}
    assert all(valid[(r["partition"], r["offset"])] == r["device_id"] for r in got)
    again = R.sample_readings_per_device(spark, data).collect()
    assert sorted(keys) == sorted((r["partition"], r["offset"]) for r in again)


def test_land_by_day_round_trip(spark, case, scratch):
    data, py = case
    back = R.land_readings_by_day(spark, data, root=scratch)
    want = [dict(dt=day_of(r["arrival"]).strftime("%Y%m%d"), partition=r["partition"], offset=r["offset"],
                 **{f: r[f] for f in FIELDS}) for r in py]
    assert_same(back, want)
    # Rerunning one day replaces only that day.
    day = want[0]["dt"]
    again = R.land_readings_by_day(spark, data, root=scratch, day=day)
    assert_same(again, want)


def test_json_array_backfill_and_shards(spark, case, scratch):
    data, py = case
    want = [{f: r[f] for f in FIELDS} for r in py]
    one = R.backfill_topic_json_array(spark, data, root=scratch, day="20260330")
    assert_same(one, want)
    import json as _json
    with open(f"{scratch}/iot_data/20260330.json", encoding="utf-8") as fh:
        text = fh.read()
    assert text.startswith("[\n") and text.endswith("\n]")
    assert len(_json.loads(text.replace("NaN", "null"))) == len(py)
    sharded = R.backfill_topic_json_array(spark, data, root=scratch, day="20260331", shards=7)
    assert_same(sharded, want)
    import os
    folder = f"{scratch}/iot_data/20260331"
    files = [os.path.join(folder, f) for f in os.listdir(folder) if not f.startswith(("_", "."))]
    assert 1 <= len(files) <= 7
    for f in files:
        with open(f, encoding="utf-8") as fh:
            body = fh.read()
        assert body.startswith("[\n") and body.endswith("\n]")
        assert isinstance(_json.loads(body.replace("NaN", "null")), list)


def test_publish_round_trip(spark, case, scratch):
    data, py = case
    got = R.publish_readings_to_topic(spark, data, spool=f"{scratch}/spool")
    rows = got.collect()
    assert all(r["key"] is None and r["topic"] == "iot_data" for r in rows)
    parsed = (got.select(F.from_json("value", "device_id int, temperature double, humidity double, "
                                              "timestamp string, location struct<lat: double, lon: double>")
                         .alias("d")).select("d.device_id", "d.temperature", "d.humidity", "d.timestamp",
                                             "d.location.lat", "d.location.lon"))
    assert_same(parsed, [{f: r[f] for f in FIELDS} for r in _readings(py)])


def test_device_daily_uptime(spark, case):
    data, py = case
    hours = collections.defaultdict(set)
    counts = collections.Counter()
    for r in _readings(py):
        d = day_of(r["arrival"])
        hours[(r["device_id"], d)].add(_hour(r["arrival"]))
        counts[(r["device_id"], d)] += 1
    want = [dict(device_id=k[0], day=k[1], active_hours=len(v), readings=counts[k], uptime=len(v) / 24)
            for k, v in hours.items()]
    assert_same(R.device_daily_uptime(spark, data), want)


def test_device_offline_alerts(spark, case):
    data, py = case
    rs = _readings(py)
    last_day = max(day_of(r["arrival"]) for r in rs)
    by_dev = collections.defaultdict(list)
    for r in rs:
        by_dev[r["device_id"]].append(utc(r["arrival"]))
    want = []
    for dev, ts in by_dev.items():
        ts.sort()
        d = ts[0].date()
        while d <= last_day:
            end = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(), UTC)
            seen = [t for t in ts if t < end]
            hours = (end - seen[-1]).total_seconds() / 3600
            if hours > 6:
                want.append(dict(day=d, device_id=dev, last_seen=seen[-1], silent_hours=hours))
            d += dt.timedelta(days=1)
    assert_same(R.device_offline_alerts(spark, data), want)


def test_single_quoted_payloads_are_malformed(spark):
    from landfall.functions import decode_readings
    rows = [(b"{'device_id': 7}",), (b'{"device_id": 7}',)]  # made-up payloads
    got = decode_readings(spark.createDataFrame(rows, "value binary")).collect()
    assert [r["device_id"] for r in got] == [None, 7]
