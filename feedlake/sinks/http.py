"""Sending records over HTTP from executors, with one receipt per record.

The producers post one record per request to a topic proxy, or put records
to a stream gateway singly or in batches. Here the sends run inside
``mapInPandas`` on the executors, and every send
yields a receipt row. Sending is not idempotent, so receipts are written to
a table exactly once and callers read that table instead of recomputing the
sending DataFrame (which would send again).

A transport is any picklable callable ``(method, path, body, content_type)
-> (status or None, response text or None)``; ``UrllibTransport`` talks to a
real endpoint, and tests pass their own.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from feedlake.functions import base64_text, is_json_object
from feedlake.operators.messages import STREAM_PREFIX, keyed_envelope, put_record_request, topic_envelope
from feedlake.session import ship_package

Transport = Callable[[str, str, str, str], tuple]
TOPIC_CONTENT_TYPE = "application/vnd.kafka.json.v2+json"
STREAM_CONTENT_TYPE = "application/json"
SOURCE_RECEIPT_SCHEMA = "send_id long, target string, ind long, key string, value string, status int, response string, sent_at timestamp"
RECEIPT_SCHEMA = "send_id long, target string, key string, value string, status int, response string, sent_at timestamp"


class UrllibTransport:
    """Plain HTTP(S) transport against ``base_url``; network errors give no status."""

    def __init__(self, base_url: str, timeout: float = 10.0):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout

    def __call__(self, method: str, path: str, body: str, content_type: str):
        req = urllib.request.Request(
            self.base_url + path, data=body.encode("utf-8"), method=method, headers={"Content-Type": content_type}
        )
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None


def _now() -> pd.Timestamp:
    return pd.Timestamp(time.time_ns() // 1000, unit="us", tz="UTC")


def _call(transport: Transport, method: str, path: str, body: str, content_type: str) -> tuple:
    """One send; an exception becomes a receipt without status instead of failing the task.

    A failed task would be retried and would send its whole batch again.
    """
    try:
        status, response = transport(method, path, body, content_type)
    except Exception as err:
        return None, json.dumps({"error": f"{type(err).__name__}: {err}"})
    return status, response


DEFAULT_CONCURRENCY = 8
# The receipt of a value that is not one JSON object: it would make an invalid request, so it stays here.
NOT_SENT = json.dumps({"error": "not sent: the value is not one JSON object"})


def _send_each(transport: Transport, method: str, content_type: str, path_of, concurrency: int = DEFAULT_CONCURRENCY):
    """Send the ``body`` of each row; its other columns stay in the receipt."""

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One pool per task: up to ``concurrency`` requests in flight, receipts in input order.
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for pdf in batches:
                def send(item):
                    target, body = item
                    status, response = None, NOT_SENT
                    if isinstance(body, str):
                        status, response = _call(transport, method, path_of(target), body, content_type)
                    return _record_status(status, response), response, _now()

                sent = pd.DataFrame(list(pool.map(send, zip(pdf["target"], pdf["body"]))), columns=["status", "response", "sent_at"])
                yield pd.concat([pdf.drop(columns="body"), sent.astype({"status": "Int32"})], axis=1)
    return fn


def _write_receipts(receipts: DataFrame, out_dir: str) -> DataFrame:
    receipts.write.mode("errorifexists").parquet(out_dir)
    return receipts.sparkSession.read.parquet(out_dir)


def publish_topics(
    messages: DataFrame, transport: Transport, out_dir: str, concurrency: int = DEFAULT_CONCURRENCY
) -> DataFrame:
    """POST each message (``topic``, ``value``) to ``/topics/<topic>`` as one topic envelope.

    Each task keeps up to ``concurrency`` requests in flight. A value that is not
    one JSON object is not sent; its receipt has no status and says why. Returns
    the receipts table written to ``out_dir``; ``send_id`` numbers its rows.
    """
    ship_package(messages.sparkSession)
    requests = messages.select(
        F.monotonically_increasing_id().alias("send_id"),
        F.col("topic").alias("target"), F.lit(None).cast("string").alias("key"), "value",
        F.when(is_json_object(F.col("value")), topic_envelope(F.col("value"))).alias("body"),
    )
    sender = _send_each(transport, "POST", TOPIC_CONTENT_TYPE, lambda t: f"/topics/{t}", concurrency)
    sent = requests.mapInPandas(sender, RECEIPT_SCHEMA)
    return _write_receipts(sent, out_dir)


def put_records_singly(
    records: DataFrame, transport: Transport, out_dir: str, concurrency: int = DEFAULT_CONCURRENCY
) -> DataFrame:
    """PUT each record (``stream_name``, ``partition_key``, ``value``) to ``/streams/<name>/record``.

    Each task keeps up to ``concurrency`` requests in flight.
    """
    ship_package(records.sparkSession)
    requests = records.select(
        F.monotonically_increasing_id().alias("send_id"),
        F.col("stream_name").alias("target"), F.col("partition_key").alias("key"), "value",
        put_record_request(F.col("stream_name"), F.col("value"), F.col("partition_key")).alias("body"),
    )
    sender = _send_each(transport, "PUT", STREAM_CONTENT_TYPE, lambda s: f"/streams/{s}/record", concurrency)
    sent = requests.mapInPandas(sender, RECEIPT_SCHEMA)
    return _write_receipts(sent, out_dir)


def send_to_topic_and_stream(
    messages: DataFrame, route: str, transport: Transport, out_dir: str, first_id: Column, concurrency: int = DEFAULT_CONCURRENCY
) -> DataFrame:
    """Send each record (``topic``, ``ind``, ``value``) to its topic, or to the keyed stream of the same name.

    ``route`` is ``"topic"`` or ``"stream"``. A stream's records carry its name as their
    key. Returns the receipts table written to ``out_dir``, which keeps ``ind``.
    ``first_id`` turns a row's number into its ``send_id``.
    """
    ship_package(messages.sparkSession)
    value, to_stream = F.col("value"), route == "stream"
    target = F.concat(F.lit(STREAM_PREFIX), F.translate("topic", ".", "-")) if to_stream else F.col("topic")
    body = keyed_envelope(target, value, target) if to_stream else topic_envelope(value)
    requests = messages.select(
        first_id.alias("send_id"), target.alias("target"), "ind", (target if to_stream else F.lit(None).cast("string")).alias("key"), "value", body.alias("body")
    )
    method, content_type, path = ("PUT", STREAM_CONTENT_TYPE, "/streams/{}/record") if to_stream else ("POST", TOPIC_CONTENT_TYPE, "/topics/{}")
    sent = requests.mapInPandas(_send_each(transport, method, content_type, path.format, concurrency), SOURCE_RECEIPT_SCHEMA)
    return _write_receipts(sent, out_dir)


def _send_until_accepted(transport: Transport, max_tries: int, pause: float, concurrency: int):
    """Send the ``body`` of each row up to ``max_tries`` times, with a receipt for each try."""

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def send(row) -> list[tuple]:
            to_stream, receipts = row.target.startswith(STREAM_PREFIX), []
            method, path, content_type = (
                ("PUT", f"/streams/{row.target}/record", STREAM_CONTENT_TYPE) if to_stream else ("POST", f"/topics/{row.target}", TOPIC_CONTENT_TYPE)
            )
            for n in range(max_tries):
                if n:
                    time.sleep(pause * 2 ** (n - 1))
                status, response = _call(transport, method, path, row.body, content_type)
                status = _record_status(status, response)
                receipts.append((row.send_id + n, row.target, row.key, row.value, status, response, _now()))
                if status == 200:
                    break
            return receipts

        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for pdf in batches:
                tries = [receipt for receipts in pool.map(send, pdf.itertuples(index=False)) for receipt in receipts]
                yield pd.DataFrame(tries, columns=["send_id", "target", "key", "value", "status", "response", "sent_at"]).astype({"status": "Int32"})
    return fn


def send_until_accepted(
    records: DataFrame, transport: Transport, out_dir: str, first_id: int = 0, max_tries: int = 3, pause: float = 1.0,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Send each record (``target``, ``key``, ``value``) until it is accepted, at most ``max_tries`` times.

    Targets that start with ``streaming-`` are keyed streams, all others topics. Each try
    leaves a receipt, numbered from ``first_id`` on. The pause between tries starts at ``pause``
    seconds and doubles. Values must be JSON objects.
    """
    ship_package(records.sparkSession)
    target, value = F.col("target"), F.col("value")
    body = F.when(target.startswith(STREAM_PREFIX), keyed_envelope(target, value, F.col("key"))).otherwise(topic_envelope(value))
    number = F.monotonically_increasing_id() * max_tries + first_id
    requests = records.select(number.alias("send_id"), "target", "key", "value", body.alias("body"))
    return _write_receipts(requests.mapInPandas(_send_until_accepted(transport, max_tries, pause, concurrency), RECEIPT_SCHEMA), out_dir)


def _send_batches(transport: Transport, max_records: int):
    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for stream, group in pdf.groupby("target", sort=False):
                for start in range(0, len(group), max_records):
                    chunk = group.iloc[start:start + max_records]
                    body = json.dumps({
                        "StreamName": stream,
                        "Records": [{"Data": d, "PartitionKey": k} for d, k in zip(chunk["data_b64"], chunk["key"])],
                    })
                    status, response = _call(transport, "PUT", f"/streams/{stream}/records", body, STREAM_CONTENT_TYPE)
                    per_record = _split_response(response, len(chunk))
                    now = _now()
                    for send_id, key, value, resp in zip(chunk["send_id"], chunk["key"], chunk["value"], per_record):
                        out.append((send_id, stream, key, value, _record_status(status, resp), resp, now))
            yield pd.DataFrame(out, columns=["send_id", "target", "key", "value", "status", "response", "sent_at"]).astype(
                {"status": "Int32"}
            )
    return fn


def _record_status(status, response):
    """A record's own status: a request can succeed while the service rejects a record in it.

    The stream service reports that as ``ErrorCode``, the topic proxy as the
    ``error_code`` of the record's offset.
    """
    try:
        answer = json.loads(response)
        rejected = answer.get("ErrorCode") or next((o["error_code"] for o in answer.get("offsets", ()) if o.get("error_code")), None)
    except (TypeError, ValueError, AttributeError):
        rejected = None
    if status != 200 or not rejected:
        return status
    return 429 if "Throughput" in str(rejected) else 500


def _split_response(response, n: int) -> list:
    try:
        items = json.loads(response)["Records"]
        if isinstance(items, list) and len(items) == n:
            return [json.dumps(i) for i in items]
    except (TypeError, ValueError, KeyError):
        pass
    return [response] * n


def put_records_batched(records: DataFrame, transport: Transport, out_dir: str, max_records: int = 500) -> DataFrame:
    """PUT records to ``/streams/<name>/records`` in chunks of at most ``max_records`` per request.

    Chunks never span streams; each record still gets its own receipt.
    """
    ship_package(records.sparkSession)
    requests = records.select(
        F.monotonically_increasing_id().alias("send_id"),
        F.col("stream_name").alias("target"), F.col("partition_key").alias("key"), "value",
        base64_text(F.col("value")).alias("data_b64"),
    )
    sent = requests.mapInPandas(_send_batches(transport, max_records), RECEIPT_SCHEMA)
    return _write_receipts(sent, out_dir)
