import datetime as dt

from fileledger.plans import api_log, listings
from tests.builders import O1, P1, inbound_row, ledger
from tests.test_tokens import SECRET, token

T = dt.datetime(2025, 4, 1, 10, 0, 0)
T_S = int(dt.datetime(2025, 4, 1, 10, 0, 0, tzinfo=dt.timezone.utc).timestamp())


def test_session_first_use(spark):
    # Made-up account and tokens for the test.
    users = [("AAAAAAAA-0000-4000-8000-000000000001", "N", "a@x.test", "pw", False)]
    attempts = [(1, T, "a@x.test", "pw")]
    header = "Bearer " + token({"name": "a@x.test", "iat": T_S, "exp": T_S + 3600}, secret=SECRET)
    requests = [(10, T + dt.timedelta(seconds=90), "/api/inboundfiles", header, "{}"),
                (11, T + dt.timedelta(seconds=600), "/api/inboundfiles", header, "{}"),
                (12, T + dt.timedelta(seconds=4000), "/api/inboundfiles", header, "{}")]
    led = ledger(spark, ledger_users=users, login_attempts=attempts, api_requests=requests)
    (row,) = api_log.session_first_use.on(led, SECRET).collect()
    assert (row.session_id, row.n_requests, row.first_use_s) == (1, 2, 90)


def test_batch_and_replay_plans_have_no_cartesian_product(spark, data_root):
    source = f"{data_root}/sf0.001"
    for df in (listings.batch_inbound_listing(spark, source),
               api_log.api_request_replay(spark, source, secret=SECRET)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_unused_grants(spark):
    # Made-up accounts and tokens for the test.
    users = [("AAAAAAAA-0000-4000-8000-000000000001", "N", "a@x.test", "pw", False),
             ("AAAAAAAA-0000-4000-8000-000000000004", "M", "b@x.test", "pw", False)]
    header = "Bearer " + token({"name": "a@x.test"}, secret=SECRET)
    other = "Bearer " + token({"name": "B@x.test "}, secret=SECRET)
    grants = [("AAAAAAAA-0000-4000-8000-000000000004", O1, False),
              ("AAAAAAAA-0000-4000-8000-000000000001", O1, False),
              ("AAAAAAAA-0000-4000-8000-000000000002", O1, False),
              ("AAAAAAAA-0000-4000-8000-000000000003", O1, True)]
    requests = [(1, T, "/api/inboundfiles", header, '{"id": "aaaaaaaa-0000-4000-8000-000000000001"}'),
                (2, T, "/api/inboundfiles", None, '{"id": "AAAAAAAA-0000-4000-8000-000000000002"}'),
                # Asking for another user's files counts for the one who asks.
                (3, T, "/api/inboundfiles", other, '{"id": "AAAAAAAA-0000-4000-8000-000000000002"}')]
    led = ledger(spark, ledger_users=users, user_grants=grants, api_requests=requests,
                 us_orgs=[(O1, "Org")], them_partners=[(P1, "P")],
                 inbound_files=[inbound_row("I1", O1, P1)])
    got = {r.NaesbUserKey[-1]: (r.n_requests, r.unused) for r in
           api_log.unused_grants.on(led, SECRET).collect()}
    assert got == {"1": (1, False), "2": (0, True), "4": (1, False)}
