"""Push notices: file-change notices from the drive and upload notices from storage.

Both arrive as rows of an HTTP push log (``push_requests``).  File-change
notices carry the resource state header; upload notices carry a JSON envelope
whose ``message.data`` is base64 of a JSON object naming a ``bucket`` and an
object ``name``.  Everything is a built-in expression (variant parsing,
base64, UTF-8 validation), so it runs the same in batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEBHOOK_ENDPOINT = "/webhook"
UPLOAD_ENDPOINT = "/"


def triage_change(state: Column) -> tuple[Column, Column]:
    """(action, reason) for a resource state, compared exactly.

    ``update`` is processed; NULL, empty or ``sync`` is a sync ping; any other
    state is ignored and named in the reason.
    """
    action = F.when(state == "update", F.lit("process")).otherwise(F.lit("ignore"))
    reason = (F.when(state == "update", F.lit(None).cast("string"))
              .when(state.isNull() | (state == "") | (state == "sync"), F.lit("sync event"))
              .otherwise(F.concat(F.lit("state="), state)))
    return action, reason


def triage_drive_changes(requests: DataFrame) -> DataFrame:
    """One row per file-change notice: ``process`` it or ``ignore`` it, and why."""
    action, reason = triage_change(F.col("resource_state"))
    return (requests.filter(F.col("endpoint") == WEBHOOK_ENDPOINT)
            .select("request_id", action.alias("action"), reason.alias("reason")))


def _kind(v: Column) -> Column:
    """Top-level JSON kind of a variant: OBJECT, ARRAY, STRING, VOID, ..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def _falsy(v: Column) -> Column:
    """JSON values that count as "no payload": null, false, 0, "", {} and []."""
    kind = _kind(v)
    as_text = F.to_json(v)
    return (F.is_variant_null(v)
            | (kind == "VOID")
            | ((kind == "BOOLEAN") & (as_text == "false"))
            | (kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")
               & (F.try_variant_get(v, "$", "double") == 0))
            | ((kind == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
            | ((kind == "OBJECT") & (as_text == "{}"))
            | ((kind == "ARRAY") & (as_text == "[]")))


def decode_base64(text: Column) -> Column:
    """Bytes of base64 text as lenient decoders read it; NULL when it is incomplete.

    Characters outside the alphabet (line breaks, say) are skipped, and the text
    ends where padding completes a group of four.  Non-ASCII text is refused.
    """
    parts = F.split(F.regexp_replace(text, "[^A-Za-z0-9+/=]", ""), "=")

    def follow(so_far: Column, part: Column) -> Column:
        joined = F.concat(so_far["text"], part)
        filled = F.length(joined) % 4
        # After two characters of a group, only a second padding sign in a row completes it.
        return F.when(so_far["ended"], so_far).otherwise(F.struct(
            joined.alias("text"), ((filled == 3) | ((filled == 2) & (part == ""))).alias("ended")))

    start = F.struct(F.lit("").alias("text"), F.lit(False).alias("ended"))
    padded = F.aggregate(F.slice(parts, F.lit(1), F.size(parts) - 1), start, follow)
    whole = F.concat(padded["text"], F.element_at(parts, -1))
    groups = (F.when(padded["ended"], F.concat(padded["text"], F.repeat(F.lit("="), 4 - F.length(padded["text"]) % 4)))
              .when(F.length(whole) % 4 == 0, whole))
    return F.when(~text.rlike("[^\\x00-\\x7F]"), F.try_to_binary(groups, F.lit("base64")))


def _string(v: Column) -> Column:
    return F.when(_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _with_event(requests: DataFrame) -> DataFrame:
    """Add what ``body`` holds at each level down to the event's ``_bucket`` and ``_name``.

    Each step reads columns of the one before it, so nothing is decoded twice.
    """
    c = F.col
    steps = [
        {"_env": F.try_parse_json("body")},
        {"_message": F.try_variant_get(c("_env"), "$.message", "variant"), "_env_kind": _kind(c("_env")),
         "_empty": c("_env").isNull() | _falsy(c("_env"))},
        {"_data": F.try_variant_get(c("_message"), "$.data", "variant"), "_message_kind": _kind(c("_message"))},
        {"_data_text": _string(c("_data"))},
        {"_event": F.try_parse_json(F.try_validate_utf8(decode_base64(c("_data_text")).cast("string")))},
        {"_event_kind": _kind(c("_event")), "_bucket": _string(F.try_variant_get(c("_event"), "$.bucket", "variant")),
         "_name": _string(F.try_variant_get(c("_event"), "$.name", "variant"))},
    ]
    for step in steps:
        requests = requests.withColumns(step)
    return requests


def with_object_name(requests: DataFrame, name: str) -> DataFrame:
    """Add the object name in ``body`` as column ``name``, whether or not the notice is accepted."""
    kept = [c for c in requests.columns if c != name]
    return _with_event(requests).select(*kept, F.col("_name").alias(name))


def with_decoded_notice(requests: DataFrame) -> DataFrame:
    """Add ``outcome``, ``bucket`` and ``name`` of the upload notice in ``body``.

    The first failing check wins: ``no_payload``, ``bad_format``,
    ``missing_data``, ``error`` (data is not base64 of UTF-8 JSON naming a
    string bucket and name), ``ignored`` (not a ``.zip`` name), ``accepted``.
    """
    c = F.col
    outcome = (F.when(c("_empty"), "no_payload")
               .when((c("_env_kind") != "OBJECT") | c("_message").isNull(), "bad_format")
               .when((c("_message_kind") != "OBJECT") | c("_data").isNull(), "missing_data")
               .when(c("_event").isNull() | (c("_event_kind") != "OBJECT") | c("_bucket").isNull() | c("_name").isNull(), "error")
               .when(~c("_name").endswith(".zip"), "ignored").otherwise("accepted"))
    rows = _with_event(requests.drop("outcome", "bucket", "name")).withColumn("outcome", outcome)
    decoded = c("outcome").isin("ignored", "accepted")
    return rows.select(*[col for col in rows.columns if not col.startswith("_")],
                       F.when(decoded, c("_bucket")).alias("bucket"), F.when(decoded, c("_name")).alias("name"))


def process_upload_notices(requests: DataFrame) -> DataFrame:
    """One row per upload notice with its outcome and decoded object.

    A redelivered message is judged again on its own row; see
    :func:`accepted_objects` for handing each object to ingestion once.
    """
    notices = requests.filter(F.col("endpoint") == UPLOAD_ENDPOINT).select("request_id", "body")
    return with_decoded_notice(notices).select("request_id", "outcome", "bucket", "name")


def accepted_objects(notices: DataFrame) -> DataFrame:
    """Distinct accepted objects with their delivery count and first delivery.

    ``notices`` needs ``request_id``, ``received_at``, ``outcome``, ``bucket`` and
    ``name``.  The first delivery is the earliest by ``received_at``, ties to
    the smaller request id; it is one ``min`` over a struct, so a much
    redelivered object is still one partial aggregate per task.
    """
    first = F.min(F.struct("received_at", "request_id"))
    return (notices.filter(F.col("outcome") == "accepted")
            .groupBy("bucket", "name")
            .agg(F.count("*").alias("deliveries"), first.alias("first"))
            .select("bucket", "name", "deliveries",
                    F.col("first.request_id").alias("first_request_id"),
                    F.col("first.received_at").alias("first_received_at")))
