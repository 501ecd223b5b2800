"""Comparison helpers: Spark rows against DuckDB SQL or plain Python results."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb

TABLES = ["brokers", "installations", "products", "iot_messages", "sales_ledger"]


def norm(v):
    """A hashable, order-free form of a value, doubles rounded to 9 significant digits."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in sorted(v.asDict().items()))
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def multiset(rows, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in rows), key=repr)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def sql_rows(con, sql: str) -> list[dict]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return [dict(zip(cols, r)) for r in res.fetchall()]


def assert_same(df, expected_rows: list[dict]):
    cols = df.columns
    got = multiset([r.asDict() for r in df.collect()], cols)
    want = multiset(expected_rows, cols)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want, (set(got) - set(want), set(want) - set(got))


# ---------------------------------------------------------------- reading decoder

_SPECIAL = {"NaN": math.nan, "+NaN": math.nan, "-NaN": math.nan, "Infinity": math.inf,
            "+Infinity": math.inf, "+INF": math.inf, "INF": math.inf, "-Infinity": -math.inf,
            "-INF": -math.inf}


def _int32(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -2**31 <= v < 2**31 else None


def _double(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and v in _SPECIAL:
        return _SPECIAL[v]
    return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return repr(v)


def decode_reading(value) -> tuple:
    """(device_id, temperature, humidity, timestamp, lat, lon) of one payload, by the JSON rules."""
    none = (None,) * 6
    if value is None:
        return none
    text = bytes(value).decode("utf-8", errors="replace").lstrip(" \t\r\n")
    if not text:
        return none
    try:
        obj, _ = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return none
    if not isinstance(obj, dict):
        return none
    loc = obj.get("location")
    lat = lon = None
    if isinstance(loc, dict):
        lat, lon = _double(loc.get("lat")), _double(loc.get("lon"))
    return (_int32(obj.get("device_id")), _double(obj.get("temperature")), _double(obj.get("humidity")),
            _text(obj.get("timestamp")), lat, lon)


def python_readings(spark, data_dir: str) -> list[dict]:
    """Every message decoded in plain Python, with its envelope."""
    rows = spark.read.parquet(f"{data_dir}/iot_messages.parquet").collect()
    out = []
    for r in rows:
        d = decode_reading(r["value"])
        out.append({"partition": r["partition"], "offset": r["offset"], "arrival": r["timestamp"],
                    "value": r["value"], "device_id": d[0], "temperature": d[1], "humidity": d[2],
                    "timestamp": d[3], "lat": d[4], "lon": d[5]})
    return out
