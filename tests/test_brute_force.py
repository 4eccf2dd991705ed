"""Jobs without reference SQL, checked on the sf0.01 tables against brute-force
Python over the same rows, their error bounds, or a held-out baseline."""

import base64
import collections
import datetime as dt
import hashlib
import hmac
import itertools
import json
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from fileledger.functions.pyhelpers import body_id
from fileledger.plans import accounts, api_log, approx, disclosure, graph, listings, models

# The signing secret the test tables were generated with.
SECRET = "ledger-test-secret-7f3a"
HASHES = {"HS256": hashlib.sha256, "HS384": hashlib.sha384, "HS512": hashlib.sha512}


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def tables(source):
    return lambda name: pq.read_table(f"{source}/{name}.parquet").to_pandas()


def _segment(s):
    if not re.fullmatch(r"[A-Za-z0-9_-]*={0,2}", s):
        return None
    try:
        return base64.urlsafe_b64decode(s.rstrip("=") + "=" * (-len(s.rstrip("=")) % 4))
    except ValueError:
        return None


def verdict(header, ts):
    """Independent token verdict: (status, name)."""
    if header is None or len(header) < 7:
        return "malformed", None
    parts = header[7:].split(".")
    if len(parts) != 3:
        return "malformed", None
    try:
        head, claims = (json.loads(_segment(p)) for p in parts[:2])
    except (TypeError, ValueError):
        return "malformed", None
    if not isinstance(head, dict) or not isinstance(claims, dict):
        return "malformed", None
    alg = head.get("alg")
    if alg not in HASHES:
        return "bad_alg", None
    sig = _segment(parts[2])
    good = hmac.new(SECRET.encode(), f"{parts[0]}.{parts[1]}".encode(), HASHES[alg]).digest()
    if sig != good:
        return "bad_signature", None
    now = int(ts.replace(tzinfo=dt.timezone.utc).timestamp())

    def num(k):
        v = claims.get(k)
        return int(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    name = claims.get("name") if isinstance(claims.get("name"), str) else None
    if num("exp") is not None and now > num("exp"):
        return "expired", name
    if any(num(k) is not None and now < num(k) for k in ("iat", "nbf")):
        return "not_yet_valid", name
    return "valid", name


@pytest.fixture(scope="module")
def verdicts(tables):
    req = tables("api_requests").drop_duplicates("request_id")
    return {r.request_id: verdict(r.auth_header, r.ts.to_pydatetime()) for r in req.itertuples()}


def test_token_audit_equals_independent_verifier(spark, source, verdicts):
    got = {r.request_id: (r.status, r.name) for r in api_log.token_audit(spark, source, secret=SECRET).collect()}
    assert got == verdicts


def test_heavy_hitters_and_rate_outliers(spark, source, tables, verdicts):
    req = tables("api_requests").drop_duplicates("request_id").set_index("request_id")
    signed = [(rid, name, req.loc[rid, "ts"]) for rid, (st, name) in verdicts.items()
              if st in ("expired", "not_yet_valid", "valid") and name is not None]
    norm = lambda n: re.sub(" +$", "", n).lower()
    counts = collections.Counter(norm(n) for _, n, _ in signed)
    total = len(signed)
    got = {r.name_norm: r.est_requests for r in
           api_log.heavy_hitter_tokens(spark, source, secret=SECRET).collect()}
    for name, c in counts.items():
        if c >= 0.01 * total:
            assert name in got and c <= got[name] <= c + 0.001 * total
    assert all(counts[n] >= 0.005 * total for n in got)
    hourly = collections.Counter((norm(n), ts.floor("h").to_pydatetime()) for _, n, ts in signed)
    want = {k: v for k, v in hourly.items() if v >= 10}
    got = {(r.name_norm, r.hour): r.n_requests for r in
           api_log.api_rate_outliers(spark, source, secret=SECRET).collect()}
    assert got == want


def test_replay_counts_equal_batch_listing_rows(spark, source):
    replay = {r.request_id: r for r in api_log.api_request_replay(spark, source, secret=SECRET).collect()}
    for direction, job in (("inbound", listings.batch_inbound_listing),
                           ("outbound", listings.batch_outbound_listing)):
        rows = collections.Counter(r.request_id for r in job(spark, source).select("request_id").collect())
        for rid, r in replay.items():
            if r.outcome == "ok" and r.route == f"/api/{direction}files":
                assert r.n_rows == rows[rid]
            if r.outcome == "no_rows" and r.route == f"/api/{direction}files":
                assert rows[rid] == 0


def test_public_records_round_trip(spark, source, tables):
    user = tables("user_grants").query("Inactive == False").groupby("NaesbUserKey").size() \
        .sort_values(ascending=False).index[0]
    rows = listings.inbound_listing(spark, source, user_key=user).dropna().collect()
    records = listings.inbound_public_records(spark, source, user_key=user).collect()
    assert len(records) == len(rows)
    parsed = collections.Counter((json.loads(r.record)["file_key"], json.loads(r.record)["file_plain_text"])
                                 for r in records)
    assert parsed == collections.Counter((r.InboundFileKey, r.Plaintext) for r in rows)
    assert all("Ciphertext" not in r.record and "ENC1:" not in r.record for r in records)


def test_similarity_recall_and_precision(spark, source, tables):
    g = tables("user_grants")
    sets = g[g.Inactive == False].groupby("NaesbUserKey").UsKey.apply(frozenset)
    sets = sets[sets.map(len) >= 2]
    jac = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
           for a, b in itertools.combinations(sorted(sets.index), 2)}
    got = {(r.user_a, r.user_b): r.jaccard for r in graph.user_access_similarity(spark, source).collect()}
    assert {k for k, v in jac.items() if v >= 0.8} <= set(got)
    assert all(jac[k] >= 0.6 and abs(jac[k] - v) < 1e-12 for k, v in got.items())


def test_components_equal_union_find(spark, source, tables):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    vertices = set()
    g = tables("user_grants")
    for r in g[g.Inactive == False].itertuples():
        vertices |= {("user", r.NaesbUserKey), ("org", r.UsKey)}
        parent[find(("user", r.NaesbUserKey))] = find(("org", r.UsKey))
    for t in ("inbound_files", "outbound_files"):
        for r in tables(t)[["UsKey", "ThemKey"]].itertuples():
            vertices |= {v for v in (("org", r.UsKey), ("partner", r.ThemKey)) if v[1] is not None}
            if r.UsKey is not None and r.ThemKey is not None:
                parent[find(("org", r.UsKey))] = find(("partner", r.ThemKey))
    groups = collections.defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    want = {v: (min(k for _, k in m), len(m)) for m in groups.values() for v in m}
    got = {(r.vertex_type, r.vertex_key): (r.component_id, r.component_size)
           for r in graph.exchange_graph_components(spark, source).collect()}
    assert got == want


def test_quantiles_within_rank_bounds(spark, source, tables):
    o = tables("outbound_files").drop_duplicates("OutboundFileKey").dropna(
        subset=["ThemKey", "CreatedAt", "Attempt1At"])
    o = o.assign(wait=(o.Attempt1At - o.CreatedAt).dt.total_seconds())
    got = {r.ThemKey: r for r in approx.delivery_latency_quantiles(spark, source).collect()}
    assert set(got) == set(o.ThemKey)
    for key, grp in o.groupby("ThemKey"):
        waits = np.sort(grp.wait.values)
        n = len(waits)
        assert got[key].n_files == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = np.nonzero(np.abs(waits - getattr(got[key], col)) < 1e-6)[0] + 1
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_approximate_distinct_counts(spark, source, tables):
    pairs = pd.concat([tables("inbound_files")[["UsKey", "ThemKey"]],
                       tables("outbound_files")[["UsKey", "ThemKey"]]]).dropna()
    exact = pairs.groupby("UsKey").ThemKey.nunique()
    got = {r.UsKey: r.approx_partners for r in approx.distinct_partners_per_org_approx(spark, source).collect()}
    errors = np.array([abs(got[k] - v) / v for k, v in exact.items()])
    assert set(got) == set(exact.index)
    assert (errors <= 0.05).mean() >= 0.95 and errors.max() <= 0.15
    checked = {r.attempt_id: r for r in accounts.login_check(spark, source).collect()}
    per_day = collections.defaultdict(set)
    for r in checked.values():
        if r.authenticated:
            per_day[r.ts.date()].add(r.NaesbUserKey)
    for r in accounts.daily_active_users_approx(spark, source).collect():
        exact_n = len(per_day.get(r.day, ()))
        assert abs(r.approx_active - exact_n) <= max(0.15 * exact_n, 0)


def test_sample_sizes_membership_and_determinism(spark, source, tables):
    files = tables("inbound_files").drop_duplicates("InboundFileKey").dropna(subset=["ThemKey"])
    sizes = files.groupby("ThemKey").size()
    first = approx.stratified_file_sample(spark, source, k=3, seed=7).toPandas()
    again = approx.stratified_file_sample(spark, source, k=3, seed=7).toPandas()
    other = approx.stratified_file_sample(spark, source, k=3, seed=8).toPandas()
    per = first.groupby("ThemKey").size()
    assert all(per.get(k, 0) == min(3, n) for k, n in sizes.items())
    assert set(first.InboundFileKey) <= set(files.InboundFileKey)
    assert set(first.InboundFileKey) == set(again.InboundFileKey)
    assert set(first.InboundFileKey) != set(other.InboundFileKey)


def _auc(scores, labels):
    ranks = pd.Series(scores).rank().values
    labels = np.asarray(labels, dtype=bool)
    pos, neg = labels.sum(), (~labels).sum()
    return (ranks[labels].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_escalation_model_beats_partner_baseline_minus_margin(spark, data_root):
    source = f"{data_root}/sf0.1"
    scored = models.escalation_model(spark, source).toPandas()
    o = pq.read_table(f"{source}/outbound_files.parquet").to_pandas().drop_duplicates("OutboundFileKey")
    o = o[o.Attempt1At.notna() | o.Attempt2At.notna() | o.Attempt3At.notna()]
    cutoff = pd.Timestamp("2026-03-01")
    train, test = o[o.CreatedAt < cutoff], o[o.CreatedAt >= cutoff]
    rate = train.groupby("ThemKey").Escalated.mean()
    baseline = test.ThemKey.map(rate).fillna(train.Escalated.mean())
    assert len(scored) == len(test)
    assert scored.score.between(0, 1).all()
    assert _auc(scored.score.values, scored.Escalated.values) >= _auc(
        baseline.values, test.Escalated.values) - 0.02


def test_forecast_weighs_the_whole_history_since_the_first_file(spark, source, tables):
    f = tables("inbound_files").drop_duplicates("InboundFileKey").dropna(subset=["ThemKey"])
    daily = f.assign(day=f.ReceivedAt.dt.normalize()).groupby(["ThemKey", "day"]).size()
    last = daily.index.get_level_values("day").max()
    got = {(r.ThemKey, pd.Timestamp(r.day)): r.forecast_files
           for r in models.partner_volume_forecast(spark, source).collect()}
    for partner in daily.index.get_level_values("ThemKey").unique()[:20]:
        own = daily.loc[partner]
        hist = own.reindex(pd.date_range(own.index.min(), last), fill_value=0)
        for day in pd.date_range(last + pd.Timedelta(days=1), periods=28):
            same = hist[hist.index.dayofweek == day.dayofweek]
            weights = 0.5 ** ((last - same.index).days.to_numpy() // 7 / 8)
            expected = (same * weights).sum() / weights.sum() if len(same) else 0
            assert abs(got[(partner, day)] - expected) < 1e-9


def test_guessed_logins_equal_a_scan_of_each_login_name(spark, source, tables, verdicts):
    checked = {r.attempt_id: r for r in accounts.login_check(spark, source).collect()}
    bodies = {r.request_id: body_id(r.body) for r in tables("api_requests").itertuples()}
    headers = tables("api_requests").drop_duplicates("request_id").set_index("request_id").auth_header
    used = collections.defaultdict(set)
    for request_id, (status, name) in verdicts.items():
        if status == "valid":
            claims = json.loads(_segment(headers[request_id][7:].split(".")[1]))
            used[name, int(claims.get("iat", -1))].add(request_id)
    attempts = tables("login_attempts").drop_duplicates("attempt_id").sort_values(["ts", "attempt_id"])
    failures, want = collections.Counter(), {}
    for a in attempts.itertuples():
        login = (a.email or "").rstrip(" ").lower()
        if not login:
            continue
        if not checked[a.attempt_id].authenticated:
            failures[login] += 1
            continue
        count, failures[login] = failures[login], 0
        if count >= 2:
            key = checked[a.attempt_id].NaesbUserKey
            requests = used[a.email, int(a.ts.timestamp() // 1)]
            others = {bodies[r].upper() for r in requests if bodies[r]} - {key}
            want[a.attempt_id] = key, count, len(requests), len(others)
    got = api_log.guessed_login_report(spark, source, secret=SECRET, min_failures=2).collect()
    assert len(want) > 5 and {r.attempt_id: tuple(r)[2:] for r in got} == want


def test_file_disclosure_equals_replaying_every_request(spark, source, tables, verdicts):
    requests = tables("api_requests").drop_duplicates("request_id")
    changed = pd.Timestamp("2025-10-01")
    granted = [g[g.Inactive == False].groupby("NaesbUserKey").UsKey.apply(set).to_dict()
               for g in (tables("user_grants_before"), tables("user_grants"))]
    routes = {"/api/inboundfiles": "inbound", "/api/outboundfiles": "outbound"}
    shown = collections.defaultdict(list)
    for r in requests.itertuples():
        status, name = verdicts[r.request_id]
        user = (body_id(r.body) or "").upper()
        if status == "valid" and r.route in routes and re.fullmatch("[0-9A-F]{8}(-[0-9A-F]{4}){3}-[0-9A-F]{12}", user):
            for org in granted[r.ts >= changed].get(user, ()):
                shown[routes[r.route], org].append((r.ts, None if name is None else name.rstrip(" ").lower()))
    orgs, partners = set(tables("us_orgs").UsKey), set(tables("them_partners").ThemKey)
    want, readers = {}, {}
    for direction, table, key, time in (("inbound", "inbound_files", "InboundFileKey", "ReceivedAt"),
                                        ("outbound", "outbound_files", "OutboundFileKey", "CreatedAt")):
        for f in tables(table).drop_duplicates(key)[[key, "UsKey", "ThemKey", time]].itertuples(index=False):
            seen = [s for s in shown[direction, f[1]] if s[0] >= f[3]] if f[1] in orgs and f[2] in partners else []
            readers[direction, f[0]] = {n: min(t for t, m in seen if m == n) for _, n in seen if n is not None}
            times = [t for t, _ in seen]
            want[direction, f[0]] = (len(readers[direction, f[0]]), min(times, default=None), max(times, default=None))
    got = {(r.direction, r.file_key): tuple(r)[2:]
           for r in disclosure.file_disclosure_report(spark, source, secret=SECRET).collect()}
    assert got == want and sum(n > 1 for n, _, _ in want.values()) > 50
    direction, file_key = max(want, key=lambda k: want[k][0])
    one = disclosure.file_readers(spark, source, SECRET, direction, file_key).collect()
    assert {r.reader: r.first_shown_at for r in one} == readers[direction, file_key]
