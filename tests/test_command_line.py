"""The command line, run in its own process as a scheduler would."""

from __future__ import annotations

import json
import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args: str) -> str:
    env = {**os.environ, "PYTHONPATH": REPO + os.pathsep + os.environ.get("PYTHONPATH", "")}
    out = subprocess.run([sys.executable, "-m", "landfall", "--master", "local[2]",
                          "--conf", "spark.ui.enabled=false", *args],
                         capture_output=True, text=True, env=env, timeout=600, check=True)
    return out.stdout.strip().splitlines()[-1]


def test_snapshot_and_backfill_from_the_command_line(sf01, scratch):
    path = run("snapshot-table", "--path", f"{sf01}/brokers.parquet", "--table", "brokers",
               "--splits", "4", "--root", scratch, "--day", "20260315")
    assert path.endswith("mysql_data/20260315.json")
    lines = [line for f in os.listdir(path) if f.startswith("part-")
             for line in open(os.path.join(path, f), encoding="utf-8")]
    import pyarrow.parquet as pq
    rows = pq.read_metadata(f"{sf01}/brokers.parquet").num_rows
    assert len(lines) == rows and all(json.loads(x)["id"] for x in lines)
    doc = run("backfill-topic", "--path", f"{sf01}/iot_messages.parquet", "--root", scratch, "--day", "20260316")
    with open(doc, encoding="utf-8") as fh:
        text = fh.read()
    assert text.startswith("[\n") and text.endswith("\n]")
