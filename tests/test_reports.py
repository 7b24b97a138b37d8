"""Quality, storage-log, freshness and publishing jobs against DuckDB statements."""

import base64
import json
import os

import pytest

from tests.compare import assert_same_rows, duckdb_frame, is_ordered, spark_frame, sql_text
from vitalframe.plans import assistant, events, exports, publishing, quality

QUERIES = {
    "export_row_counts": quality, "snapshot_changes": quality, "late_synced_records": quality,
    "table_coverage": quality, "freshness_report": quality,
    "glitch_readings": quality, "records_after_snapshot": quality,
    "zone_offset_changes": quality, "record_history": quality,
    "triage_drive_changes": events, "list_expired_objects": events,
    "route_dead_letters": events, "reconcile_archives": events,
    "publish_current_tables": publishing, "upsert_incoming_exports": publishing,
    "list_archives": exports, "clean_questions": assistant, "strip_code_fences": assistant,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, folder):
    module = QUERIES[name]
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sql = sql_text(os.path.join(os.path.dirname(module.__file__), f"{name}.sql"))
    actual = spark_frame(getattr(module, name)(spark, data_dir))
    expected = duckdb_frame(sql, data_dir)
    assert_same_rows(actual, expected, ordered=is_ordered(sql))


def _expected_outcome(body):
    """Plain-Python statement of the upload-notice rules."""
    try:
        env = json.loads(body) if body is not None else None
    except ValueError:
        env = None
    if not env:
        return ("no_payload", None, None)
    if not isinstance(env, dict) or "message" not in env:
        return ("bad_format", None, None)
    msg = env["message"]
    if not isinstance(msg, dict) or "data" not in msg:
        return ("missing_data", None, None)
    try:
        data = msg["data"]
        if not isinstance(data, str):
            raise TypeError(data)
        event = json.loads(base64.b64decode(data).decode("utf-8"))
        bucket, name = event["bucket"], event["name"]
        if not isinstance(bucket, str) or not isinstance(name, str):
            raise TypeError(event)
    except (ValueError, TypeError, KeyError):
        return ("error", None, None)
    if not name.endswith(".zip"):
        return ("ignored", bucket, name)
    return ("accepted", bucket, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upload_notices_match_plain_python(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r["request_id"]: (r["outcome"], r["bucket"], r["name"])
           for r in events.process_upload_notices(spark, data_dir).collect()}
    rows = duckdb_frame("SELECT request_id, body FROM push_requests WHERE endpoint = '/'", data_dir)
    want = {int(r.request_id): _expected_outcome(None if r.body is None else str(r.body))
            for r in rows.itertuples()}
    assert got == want


def test_upload_notice_edge_bodies(spark):
    # Made-up notice bodies covering each rule.
    def b64(obj):
        return base64.b64encode(json.dumps(obj).encode()).decode()
    bodies = [None, "", "null", "false", "0", "0.0", '""', "{}", "[]", "[1]", '"text"', "7",
              '{"other": 1}', '{"message": "hello"}', '{"message": {}}', '{"message": {"data": null}}',
              '{"message": {"data": 5}}', '{"message": {"data": "%%%"}}',
              '{"message": {"data": "' + base64.b64encode(b"\xff\xfe").decode() + '"}}',
              '{"message": {"data": "' + b64([1]) + '"}}',
              '{"message": {"data": "' + b64({"name": "a.zip"}) + '"}}',
              '{"message": {"data": "' + b64({"bucket": "b", "name": 3}) + '"}}',
              '{"message": {"data": "' + b64({"bucket": "b", "name": "x.ZIP"}) + '"}}',
              '{"message": {"data": "' + b64({"bucket": "b", "name": "raw/x.zip"}) + '"}}']
    rows = [(i, "/", None, None, None, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id long, endpoint string, received_at timestamp, "
                                     "resource_state string, channel_id string, body string")
    from vitalframe.operators.notices import process_upload_notices
    got = {r["request_id"]: (r["outcome"], r["bucket"], r["name"])
           for r in process_upload_notices(df).collect()}
    assert got == {i: _expected_outcome(b) for i, b in enumerate(bodies)}


def test_base64_is_decoded_leniently(spark):
    # Made-up texts, many of them damaged on purpose.
    import random

    from pyspark.sql import functions as F

    from vitalframe.operators.notices import decode_base64
    rng = random.Random(3)
    texts = ["".join(rng.choice("AQgz+/==\n -") for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    texts += ["QQ==", "QQ=", "Q=Q==", "é", "QUJD\nREVG", "=", "QQ==QQ=="]

    def plain(text):
        try:
            return base64.b64decode(text)
        except ValueError:
            return None

    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", decode_base64(F.col("t")).alias("b"))
    assert [(r.t, r.b if r.b is None else bytes(r.b)) for r in rows.collect()] == [(t, plain(t)) for t in texts]
