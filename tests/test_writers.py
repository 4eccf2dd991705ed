"""Each job's writer produces the outputs its job promises, readable back."""

import datetime as dt
import os

from fileledger.plans import accounts, api_log, models
from tests.builders import O1, P1, U1, base_ledger, ledger, outbound_row
from tests.test_tokens import SECRET, token

T = dt.datetime(2025, 4, 1, 10, 0, 0)


def text_of(path):
    out = []
    for root, _, files in os.walk(path):
        out += [open(os.path.join(root, f), encoding="utf-8").read() for f in files
                if f.endswith(".json")]
    return "".join(out)


def test_replayed_listings_are_redacted(spark, scratch):
    # Made-up account and token for the test.
    users = [(U1, "N", "a@x.test", "pw", False)]
    header = "Bearer " + token({"name": "a@x.test"}, secret=SECRET)
    led = base_ledger(spark, ledger_users=users, api_requests=[
        (1, T, "/api/inboundfiles", header, '{"id": "%s"}' % U1),
        (2, T, "/api/inboundfiles", None, '{"id": "%s"}' % U1)])
    api_log.write_replayed_listings(led, SECRET, f"{scratch}/replay")
    rows = spark.read.json(f"{scratch}/replay/inbound").collect()
    assert {r.request_id for r in rows} == {1} and len(rows) == 2
    assert "ENC1" not in text_of(f"{scratch}/replay")


def test_login_responses_and_directory(spark, scratch):
    # Made-up accounts for the test.
    users = [(U1, "N", "a@x.test", "pw-secret", False), ("AAAAAAAA-0000-4000-8000-000000000009",
                                                          None, "b@x.test", "pw-secret", False)]
    led = ledger(spark, ledger_users=users, login_attempts=[(1, T, "a@x.test", "pw-secret"),
                                                            (2, T, "a@x.test", "wrong")])
    accounts.write_login_responses(accounts.login_responses.on(led, SECRET, "iss"),
                                   f"{scratch}/logins")
    bodies = {r.attempt_id: r.body for r in spark.read.json(f"{scratch}/logins").collect()}
    assert '"token"' in bodies[1] and "unauthorized" in bodies[2]
    accounts.write_user_directory(accounts.user_directory_export.on(led), f"{scratch}/dir",
                                  f"{scratch}/dir_rejects")
    assert spark.read.json(f"{scratch}/dir").count() == 1
    assert spark.read.json(f"{scratch}/dir_rejects").count() == 1
    assert "pw-secret" not in text_of(scratch)


def test_escalation_model_is_saved_and_reloads(spark, scratch):
    rows = []
    for i in range(40):
        created = T + dt.timedelta(days=i * 3)
        rows.append(outbound_row(f"O{i}", O1, P1 if i % 2 else "CCCCCCCC-0000-4000-8000-000000000002",
                                 created=created, a1=created, escalated=(i % 4 == 1)))
    led = ledger(spark, outbound_files=rows)
    scored = models.escalation_model.on(led, cutoff="2025-06-15", model_path=f"{scratch}/model")
    assert scored.count() > 0
    assert all(0.0 <= r.score <= 1.0 for r in scored.collect())
    assert models.load_escalation_model(f"{scratch}/model").stages


def test_read_table_rejects_missing_column(spark, scratch):
    import pytest

    from fileledger.sources.readers import SchemaMismatch, read_table

    spark.createDataFrame([("k", "o")], "NaesbUserKey string, UsKey string").write.parquet(
        f"{scratch}/user_grants.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "user_grants")
