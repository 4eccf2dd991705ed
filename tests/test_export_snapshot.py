import datetime as dt
import json
import os

from pyspark.sql import functions as F

from fileledger.functions.jsonout import public_record
from fileledger.operators.records import INBOUND, OUTBOUND
from fileledger.plans import export, snapshot
from fileledger.sources.schemas import SCHEMAS
from fileledger.sources.snapshots import current_version, read_current
from tests.builders import O1, P1, U1, base_ledger, inbound_row, ledger, outbound_row

T = dt.datetime(2025, 1, 2, 3, 4, 5, 120000)


def test_inbound_public_record(spark):
    df = spark.createDataFrame([("K", O1, "", P1, "002", "f.edi", "<a>&", "secret", dt.datetime(
        2025, 1, 2), "T", True, 7, U1, False, "Org", "Partner")], [
        f.name for f in INBOUND.fields])
    record = json.loads(df.select(public_record(INBOUND)).first()[0])
    assert record == {"file_key": "K", "user_key": O1, "us_common_code": "", "them_key": P1,
                      "them_common_code": "002", "file_name": "f.edi", "file_plain_text": "<a>&",
                      "file_received_at": "2025-01-02T00:00:00Z", "transaction_id": "T",
                      "processed": "true", "inbound_file_id": "7", "naesb_user_key": U1,
                      "inactive": "false", "us_name": "Org", "ThemName": "Partner"}


def test_outbound_public_record_omits_empty_and_wraps_optional(spark):
    row = outbound_row("K", O1, P1, created=T, a1=T, receipt="", plaintext="")
    cols = ["OutboundFileKey", "OutboundFileId", "UsKey", "UsCommonCode", "ThemKey",
            "ThemCommonCode", "Filename", "Plaintext", "Ciphertext", "CreatedAt", "Attempt1At",
            "Attempt2At", "Attempt3At", "Receipt", "Result", "Escalated", "EscalatedAt", "Debug",
            "EmpowerOutgoingEdiFileKey", "DoNotSend", "LastLocation", "Ciphered", "Posted"]
    df = spark.createDataFrame([row], SCHEMAS["outbound_files"]).select(
        *cols, F.lit(U1).alias("NaesbUserKey"), F.lit(False).alias("Inactive"),
        F.lit("Org").alias("UsName"), F.lit("").alias("ThemName"))
    record = json.loads(df.select(public_record(OUTBOUND)).first()[0])
    assert "file_plain_text" not in record and "ThemName" not in record
    assert "Ciphertext" not in json.dumps(record) and "ciphered" not in record
    assert record["attempt_1_at"] == {"String": "2025-01-02T03:04:05.12Z", "Valid": True}
    assert record["attempt_2_at"] == {"String": "", "Valid": False}
    assert record["receipt"] == {"String": "", "Valid": True}
    assert record["created_at"] == "2025-01-02T03:04:05.12Z" and record["posted"] == "false"


def test_listing_export_outcomes_and_files(spark, scratch):
    led = base_ledger(spark, api_requests=[
        (1, T, "/api/inboundfiles", None, '{"id": "%s"}' % U1.lower()),
        (1, T, "/api/inboundfiles", None, '{"id": "%s"}' % U1.lower()),
        (2, T, "/api/inboundfiles", None, "{}"),
        (3, T, "/api/inboundfiles", None, '{"id": "not-a-guid"}'),
        (4, T, "/api/outboundfiles", None, '{"id": "%s"}' % U1)])
    out = export.write_listing_export(led, "inbound", f"{scratch}/ok", f"{scratch}/rejects")
    got = {r.request_id: (r.status, r.n_rows, r.n_rejected) for r in out.collect()}
    assert got == {1: ("ok", 2, 1), 2: ("bad_request", 0, 0), 3: ("no_rows", 0, 0)}
    written = spark.read.json(f"{scratch}/ok").collect()
    rejected = spark.read.json(f"{scratch}/rejects").collect()
    assert len(written) == 1 and len(rejected) == 1
    for path in (f"{scratch}/ok", f"{scratch}/rejects"):
        text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path)
                       if f.endswith(".json"))
        assert "ENC1" not in text and "Ciphertext" not in text


def test_upsert_laws(spark):
    rows = [inbound_row("K1", O1, P1, received=T, transaction="old"),
            inbound_row("K1", O1, P1, received=T + dt.timedelta(hours=1), transaction="new"),
            inbound_row("K2", O1, P1, received=T)]
    feed = ledger(spark, inbound_files=rows).inbound_files
    once = snapshot.merge_inbound(None, feed)
    twice = snapshot.merge_inbound(once, feed)
    halves = snapshot.merge_inbound(snapshot.merge_inbound(None, feed.where("TransactionId = 'old'")),
                                    feed.where("TransactionId <> 'old'"))
    as_set = lambda df: sorted(map(tuple, df.collect()))
    assert as_set(once) == as_set(twice) == as_set(halves)
    assert {r.InboundFileKey: r.TransactionId for r in once.collect()} == {"K1": "new", "K2": "T1"}


def test_upsert_into_commits_versions_and_reruns_cleanly(spark, scratch):
    feed = ledger(spark, inbound_files=[inbound_row("K1", O1, P1), inbound_row("K2", O1, P1)]
                  ).inbound_files
    root = f"{scratch}/inbound"
    assert snapshot.upsert_into(root, feed, "inbound") == 1
    assert snapshot.upsert_into(root, feed, "inbound") == 2
    assert current_version(spark, root) == 2
    assert read_current(spark, root).count() == 2


def test_ledger_snapshot_writes_complete_rows_and_redacted_rejects(spark, scratch):
    # Made-up accounts for the test.
    led = base_ledger(spark, ledger_users=[(U1, "A", "a@x.test", "secret-pw", False),
                                           (U1, "A", "a@x.test", "secret-pw", False)],
                      inbound_files=[inbound_row("K1", O1, P1), inbound_row("K2", O1, P1,
                                                                            ciphertext=None)])
    stats = {r.table_name: r for r in snapshot.ledger_snapshot_load.on(led).collect()}
    assert (stats["ledger_users"].n_read, stats["ledger_users"].n_distinct) == (2, 1)
    assert (stats["inbound_files"].n_missing, stats["inbound_files"].n_written) == (1, 1)
    snapshot.write_ledger_snapshot(led, f"{scratch}/snap", f"{scratch}/rejects")
    assert read_current(spark, f"{scratch}/snap/inbound_files").count() == 1
    rejects = read_current(spark, f"{scratch}/rejects/inbound_files")
    assert rejects.count() == 1 and "Ciphertext" not in rejects.columns


def test_record_helpers(spark):
    from fileledger.functions.jsonout import public_view, record_json
    from fileledger.operators.records import first_match, project_inbound, user_profile

    led = base_ledger(spark)
    rows = listings_of(led)
    assert project_inbound(rows).columns == [f.name for f in INBOUND.fields]
    view = public_view(rows, INBOUND)
    assert "Ciphertext" not in view.columns and "file_key" in view.columns
    assert all("Ciphertext" not in r.record for r in record_json(rows, INBOUND).collect())
    # Made-up accounts for the test.
    users = spark.createDataFrame([(U1, "N", "a@x.test", "pw", True)],
                                  SCHEMAS["ledger_users"])
    assert user_profile(users).first().IsAdmin is False and "Password" not in user_profile(users).columns
    pairs = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c")], "k int, v string")
    assert sorted(map(tuple, first_match(pairs, ["k"], ["v"]).collect())) == [(1, "a"), (2, "c")]


def listings_of(led):
    from fileledger.plans import listings

    return listings.inbound_listing.on(led, U1)
