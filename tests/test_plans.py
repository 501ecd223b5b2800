"""Physical plans: pushed filters, pruned columns, a single JSON parse, no Python in decoding."""

from __future__ import annotations

import contextlib
import io

from landfall.plans import readings as R


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_payload_parsed_once_without_python(spark, sf01):
    plan = plan_of(R.device_hourly_counts(spark, sf01))
    head = plan.split("\n\n(1)")[0]
    assert head.count("Generate") == 1
    details = plan.split("\n\n(1)", 1)[1]
    assert details.count("from_json(") == 1, details
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert python_node not in plan


def test_offset_window_pushed_into_scan(spark, sf01):
    plan = plan_of(R.backfill_offset_window(spark, sf01, {0: (100, 200)}))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "offset" in pushed[0] and "partition" in pushed[0]


def test_payload_text_reads_only_needed_columns(spark, sf01):
    plan = plan_of(R.payload_text(spark, sf01))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "timestamp" not in schema and "key" not in schema and "value" in schema


def test_sequences_aggregate_before_ordering(spark, sf01):
    for job in (R.device_session_windows, R.device_silence_gaps):
        plan = plan_of(job(spark, sf01))
        tree = plan.split("\n\n(1)")[0]
        window_at = tree.find("Window")
        aggregate_at = tree.rfind("HashAggregate")
        # In the printed tree, deeper operators come later: the bucket aggregate feeds the window.
        assert window_at != -1 and aggregate_at > window_at


def test_reports_parse_the_topic_at_most_twice(spark, sf01):
    for job in (R.sample_readings_per_device, R.device_offline_alerts):
        tree = plan_of(job(spark, sf01))
        assert 1 <= tree.count("from_json(") <= 2, job.__name__


def test_retry_rate_scans_the_topic_once_and_shuffles_hashes(spark, sf01):
    plan = plan_of(R.retry_rate_per_day(spark, sf01))
    assert plan.count("ReadSchema") == 1
    assert not any("value#" in line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning"))


def test_declared_schemas_stay_unchanged():
    # Deriving the landed schema must not alter the shared reading schema.
    from landfall.plans import streams
    from landfall.schemas import READING
    assert streams.LANDED_SCHEMA.fieldNames()[-1] == "dt"
    assert READING.fieldNames() == ["device_id", "temperature", "humidity", "timestamp", "location"]
