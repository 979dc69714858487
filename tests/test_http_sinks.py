"""HTTP senders with an in-test transport: one receipt per record, batching, failures recorded."""

import json
import tempfile
from datetime import datetime

from feedlake.plans.delivery import delivery_counts
from feedlake.sinks import http


def _transport():
    # Made-up service behaviour: fails every body that mentions "bad", raises on "boom".
    class Fake:
        def __call__(self, method, path, body, content_type):
            if "boom" in body:
                raise ConnectionError("reset")
            if path.endswith("/records"):
                n = len(json.loads(body)["Records"])
                if n > 2:
                    return 400, json.dumps({"message": "too many"})
                return 200, json.dumps({"Records": [{"SequenceNumber": str(i)} for i in range(n)]})
            return (500, '{"message": "no"}') if "bad" in body else (200, '{"offsets": [{"partition": 0, "offset": 1}]}')
    return Fake()


def test_publish_topics_receipts(spark):
    # Made-up messages.
    msgs = spark.createDataFrame(
        [("demo.pin", '{"index": 1}'), ("demo.pin", '{"index": 2, "t": "bad"}'), ("demo.geo", '{"ind": 3, "t": "boom"}')],
        "topic string, value string",
    )
    receipts = http.publish_topics(msgs, _transport(), tempfile.mkdtemp() + "/r")
    rows = sorted((r.target, r.status) for r in receipts.collect())
    assert rows == [("demo.geo", None), ("demo.pin", 200), ("demo.pin", 500)]
    report = {r.target: (r.sends, r.succeeded, r.failed) for r in delivery_counts(receipts).collect()}
    assert report == {"demo.pin": (2, 1, 1), "demo.geo": (1, 0, 1)}


def test_put_records_single_and_batched(spark):
    recs = spark.createDataFrame(
        [("streaming-demo-pin", str(i), json.dumps({"index": i})) for i in range(5)],
        "stream_name string, partition_key string, value string",
    )
    single = http.put_records_singly(recs, _transport(), tempfile.mkdtemp() + "/s").collect()
    assert len(single) == 5 and all(r.status == 200 for r in single)
    batched = http.put_records_batched(recs.coalesce(1), _transport(), tempfile.mkdtemp() + "/b", max_records=2).collect()
    assert len(batched) == 5 and all(r.status == 200 for r in batched)
    assert sorted(json.loads(r.response)["SequenceNumber"] for r in batched) == ["0", "0", "0", "1", "1"]
    too_big = http.put_records_batched(recs.coalesce(1), _transport(), tempfile.mkdtemp() + "/c", max_records=5).collect()
    assert len(too_big) == 5 and {r.status for r in too_big} == {400}


def test_concurrent_sends_keep_order_and_overlap(spark):
    import threading
    import time

    def slow_transport():
        class Slow:
            def __call__(self, method, path, body, content_type):
                time.sleep(0.1)
                return 200, json.dumps({"thread": threading.get_ident()})
        return Slow()

    msgs = spark.createDataFrame([("demo.pin", json.dumps({"index": i})) for i in range(40)], "topic string, value string").coalesce(1)
    start = time.perf_counter()
    rows = http.publish_topics(msgs, slow_transport(), tempfile.mkdtemp() + "/r", concurrency=8).collect()
    elapsed = time.perf_counter() - start
    assert [json.loads(r.value)["index"] for r in rows] == list(range(40))
    assert len({json.loads(r.response)["thread"] for r in rows}) > 1
    assert elapsed < 40 * 0.1 * 0.75


def _partly_rejecting():
    """A made-up service: it takes every request but rejects each second record of a batch."""

    def send(method, path, body, content_type):
        import json

        records = json.loads(body).get("Records", [])
        answers = [{"ErrorCode": "InternalFailure"} if i % 2 else {"SequenceNumber": str(i)} for i in range(len(records))]
        return 200, json.dumps({"Records": answers})

    return send


def test_each_record_gets_its_own_status(spark, tmp_path):
    rows = spark.createDataFrame([("s", str(i), '{"a": 1}') for i in range(4)], "stream_name string, partition_key string, value string").coalesce(1)
    receipts = http.put_records_batched(rows, _partly_rejecting(), str(tmp_path / "r")).collect()
    assert sorted(r.status for r in receipts) == [200, 200, 500, 500]
    assert len({r.send_id for r in receipts}) == 4


def test_malformed_values_are_reported_and_not_sent(spark, tmp_path):
    rows = spark.createDataFrame([("t", '{"a": 1}'), ("t", '{"a": '), ("t", None)], "topic string, value string")
    receipts = http.publish_topics(rows, _partly_rejecting(), str(tmp_path / "r")).collect()
    assert sorted((r.value or "", r.status, r.response == http.NOT_SENT) for r in receipts) == [
        ("", None, True), ('{"a": ', None, True), ('{"a": 1}', 200, False),
    ]


def _unsteady_transport(folder):
    """Made-up service that writes down each request, refuses "never" always and "second" at the first try."""

    class Unsteady:
        def __call__(self, method, path, body, content_type):
            import os
            import uuid

            with open(os.path.join(folder, uuid.uuid4().hex), "w") as f:
                f.write(json.dumps([method, path, json.loads(body)]))
            if "never" in body:
                return None, None
            if "second" in body:
                try:
                    os.mkdir(os.path.join(folder, "seen-" + path.replace("/", "-")))
                    return 200, '{"offsets": [{"partition": null, "offset": null, "error_code": 2}]}'
                except FileExistsError:
                    pass
            return 200, "{}"
    return Unsteady()


def test_failed_records_are_sent_until_accepted(spark):
    from glob import glob

    from feedlake.plans import delivery, resend
    from feedlake.schemas import SEND_RECEIPTS

    at = datetime(2024, 2, 6)
    # Made-up sends: repeated failures, one made good, one that cannot be sent, equal values to two targets.
    rows = [
        (1, "demo.pin", None, '{"a": "first"}', 500), (2, "demo.pin", None, '{"a": "first"}', None), (3, "demo.pin", None, '{"a": "second"}', 503),
        (4, "streaming-demo-pin", "k", '{"a": "first"}', 429), (5, "demo.geo", None, '{"a": "never"}', 500), (6, "demo.geo", None, '{"a": ', 500),
        (7, "demo.user", None, '{"a": 1}', 500), (8, "demo.user", None, '{"a": 1}', 200), (9, "streaming-demo-pin", None, '{"a": "first"}', 500),
    ]
    old = spark.createDataFrame([(i, t, k, v, s, None, at) for i, t, k, v, s in rows], SEND_RECEIPTS)
    log, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    requests = lambda: sorted((json.load(open(f)) for f in glob(f"{log}/*") if "seen-" not in f), key=str)
    result = {tuple(r)[:3]: tuple(r)[3:] for r in resend.resend_failed(old, _unsteady_transport(log), out, pause=0).collect()}
    assert result == {
        ("demo.pin", None, '{"a": "first"}'): (2, 1, 200), ("demo.pin", None, '{"a": "second"}'): (1, 2, 200),
        ("streaming-demo-pin", "k", '{"a": "first"}'): (1, 1, 200), ("streaming-demo-pin", None, '{"a": "first"}'): (1, 1, 200),
        ("demo.geo", None, '{"a": "never"}'): (1, 3, None), ("demo.geo", None, '{"a": '): (1, 0, None),
    }
    assert len(requests()) == 8
    assert ["POST", "/topics/demo.pin", {"records": [{"value": {"a": "first"}}]}] in requests()
    assert ["PUT", "/streams/streaming-demo-pin/record", {"stream-name": "streaming-demo-pin", "Data": {"a": "first"}, "PartitionKey": "k"}] in requests()
    new = resend.read_resend_receipts(spark, out)
    ids = [r.send_id for r in new.collect()]
    assert len(set(ids)) == len(ids) == 8 and min(ids) > 9
    assert {r.value for r in delivery.failed_for_good(old.unionByName(new)).collect()} == {'{"a": "never"}', '{"a": '}
    again = resend.resend_failed(old, _unsteady_transport(log), out, max_tries=1, pause=0).collect()
    assert sorted((r.value, r.failed_sends, r.tries) for r in again) == [('{"a": ', 1, 0), ('{"a": "never"}', 4, 1)]
    assert len(requests()) == 9
