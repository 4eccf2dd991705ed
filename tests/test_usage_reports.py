"""Rows of the reports on API usage and unusual behaviour. All accounts, tokens
and requests are made up for the test."""

import datetime as dt

from fileledger.plans import api_log, graph, models
from tests.builders import O1, O2, P1, U1, U2, inbound_row, ledger
from tests.test_tokens import NOW, NOW_S, SECRET, token

DAY = NOW.date()


def api_ledger(spark):
    a = "Bearer " + token({"name": "a@x.test", "iat": NOW_S - 10, "exp": NOW_S + 10}, secret=SECRET)
    late = "Bearer " + token({"name": "a@x.test", "iat": NOW_S - 10, "exp": NOW_S - 5}, secret=SECRET)
    gone = "Bearer " + token({"name": "gone@x.test", "iat": NOW_S - 10}, secret=SECRET)
    inbound, outbound = "/api/inboundfiles", "/api/outboundfiles"
    mine, other = f'{{"id": "{U1.lower()}"}}', f'{{"id": "{U2}"}}'
    requests = [(1, NOW, inbound, a, mine), (2, NOW, inbound, a, other), (3, NOW, inbound, late, mine),
                (4, NOW, inbound, a, "[]"), (5, NOW, "/api/health", a, None), (6, NOW, outbound, a, mine),
                (7, NOW, inbound, gone, mine), (1, NOW, inbound, a, mine)]
    return ledger(
        spark, api_requests=requests, us_orgs=[(O1, "Org"), (O2, "Org")], them_partners=[(P1, "P")],
        ledger_users=[(U1, "A", "a@x.test", "pw", False), (U2, "B", "b@x.test", "pw", False)],
        user_grants=[(U1, O1, False), (U1, O1, False), (U2, O2, False)],
        inbound_files=[inbound_row("K1", O1, P1), inbound_row("K2", O1, P1), inbound_row("K3", O2, P1)],
        login_attempts=[(1, NOW, "A@x.test", "pw"), (2, NOW, "a@x.test", "no"), (3, NOW, None, "no")])


def test_request_outcomes_per_day(spark):
    rows = {r.route: r for r in api_log.request_outcome_daily.on(api_ledger(spark), SECRET).collect()}
    inbound = rows["/api/inboundfiles"]
    assert (inbound.day, inbound.n_requests, inbound.n_ok, inbound.n_unauthorized, inbound.n_bad_request,
            inbound.n_listing_rows) == (DAY, 5, 3, 1, 1, 4 + 1 + 4)
    assert (rows["/api/outboundfiles"].n_no_rows, rows["/api/health"].n_not_found) == (1, 1)


def test_requests_for_other_accounts(spark):
    rows = api_log.cross_user_listing_audit.on(api_ledger(spark), SECRET).collect()
    assert {(r.request_id, r.token_name, r.token_user_key, r.requested_key, r.n_rows) for r in rows} == {
        (2, "a@x.test", U1, U2, 1), (7, "gone@x.test", None, U1, 4)}


def test_session_usage(spark):
    rows = {r.name: r for r in api_log.token_session_usage.on(api_ledger(spark), SECRET).collect()}
    used = rows["a@x.test"]
    assert (used.iat, used.n_requests, used.n_valid, used.n_expired) == (NOW_S - 10, 6, 5, 1)
    assert (used.first_ts, used.last_ts) == (NOW, NOW)


def test_anomaly_scores_cover_logins_and_sessions(spark):
    rows = {(r.kind, r.event_id): r for r in
            models.login_anomaly_scores.on(api_ledger(spark), SECRET).collect()}
    assert {key for key in rows if key[0] == "login"} == {("login", str(i)) for i in (1, 2, 3)}
    sessions = {r.email_norm: r for (kind, _), r in rows.items() if kind == "session"}
    assert set(sessions) == {"a@x.test", "gone@x.test"}
    assert abs(sessions["a@x.test"].failed - 1 / 6) < 1e-9
    assert rows["login", "2"].score > rows["login", "1"].score


def test_payload_shapes(spark):
    texts = ["HDR|A|1|2|3\nLIN|1\nLIN|2\nTRL|2\n", "HDR|A|1|2|3\nLIN|1\nTRL|1\n", "junk\n"]
    files = [inbound_row(f"K{i}", O1, P1, plaintext=t) for i, t in enumerate(texts)]
    rows = {r.InboundFileKey: r for r in
            models.payload_clusters.on(ledger(spark, inbound_files=[*files, files[0]]), 0.5).collect()}
    assert [(rows[f"K{i}"].cluster_size, rows[f"K{i}"].is_unusual) for i in range(3)][2] == (1, True)
    assert rows["K0"].shape.startswith("A | HDR LIN+ TRL") and len(rows) == 3


def test_old_files_count_in_the_forecast(spark):
    day = dt.datetime(2025, 1, 1)
    recent = [inbound_row(f"R{i}", O1, P1, received=day + dt.timedelta(weeks=i)) for i in (0, 40)]
    old = [*recent, inbound_row("OLD", O1, P1, received=day)]
    few, more = ({r.day: r.forecast_files for r in models.partner_volume_forecast.on(
        ledger(spark, inbound_files=rows)).collect()} for rows in (recent, old))
    assert any(more[d] > few[d] for d in few) and all(more[d] >= few[d] for d in few)


def test_a_long_path_is_one_component(spark):
    vertices = spark.createDataFrame([(f"v{i:04}", f"v{i:04}") for i in range(301)], "vid string, key string")
    edges = spark.createDataFrame([(f"v{i:04}", f"v{i + 1:04}") for i in range(299)], "src string, dst string")
    roots = {r.vid: r.root for r in graph.connected_components(vertices, edges).collect()}
    assert roots == {f"v{i:04}": "v0000" if i < 300 else "v0300" for i in range(301)}


def test_latency_of_first_requests(spark):
    login = NOW - dt.timedelta(seconds=10)
    led = api_ledger(spark)
    attempts = [(1, login, "a@x.test", "pw"), (2, login, "a@x.test", "pw"), (3, NOW, "b@x.test", "pw")]
    led._tables["login_attempts"] = spark.createDataFrame(attempts, led.login_attempts.schema)
    rows = api_log.request_latency_by_route.on(led, SECRET).collect()
    assert [tuple(r) for r in rows] == [("/api/inboundfiles", DAY, 1, 10.0, 10)]
