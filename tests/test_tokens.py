"""Bearer-token audit against tokens signed independently with Python's hmac.
The secrets, names and tokens are made up for the test."""

import base64
import datetime as dt
import hashlib
import hmac
import json

from fileledger.functions.tokens import hmac_pads
from fileledger.operators.tokens import audit_tokens
from fileledger.plans import accounts
from tests.builders import ledger

SECRET = "test-only-secret"
LONG_SECRET = "k" * 200  # longer than every hash block
NOW = dt.datetime(2025, 6, 1, 12, 0, 0, 900000)
NOW_S = int(dt.datetime(2025, 6, 1, 12, 0, 0, tzinfo=dt.timezone.utc).timestamp())
HASHES = {"HS256": hashlib.sha256, "HS384": hashlib.sha384, "HS512": hashlib.sha512}


def b64(data: bytes) -> str:
    return base64.urlsafe_b64encode(data).rstrip(b"=").decode()


def token(claims, alg="HS256", secret=SECRET, header=None):
    head = b64(json.dumps(header or {"alg": alg, "typ": "JWT"}).encode())
    body = b64(json.dumps(claims).encode())
    digest = HASHES.get(alg, hashlib.sha256)
    sig = b64(hmac.new(secret.encode(), f"{head}.{body}".encode(), digest).digest())
    return f"{head}.{body}.{sig}"


def signed(head: bytes, claims: bytes) -> str:
    """A token over any bytes, signed as HS256."""
    text = f"{b64(head)}.{b64(claims)}"
    return f"{text}.{b64(hmac.new(SECRET.encode(), text.encode(), hashlib.sha256).digest())}"


CASES = [
    (1, "Bearer " + token({"name": "a@x.test", "iat": NOW_S - 60, "exp": NOW_S + 60}), "valid"),
    (2, "Bearer " + token({"name": "a@x.test", "exp": NOW_S}), "valid"),
    (3, "Bearer " + token({"name": "a@x.test", "exp": NOW_S - 1}), "expired"),
    (4, "Bearer " + token({"name": "a@x.test", "iat": NOW_S + 1}), "not_yet_valid"),
    (5, "Bearer " + token({"name": "a@x.test", "nbf": NOW_S + 1}), "not_yet_valid"),
    (6, "Bearer " + token({"name": "a@x.test"}, secret="other"), "bad_signature"),
    (7, "Bearer " + token({"name": "a@x.test"}, header={"alg": "none"}), "bad_alg"),
    (8, "Bearer " + ".".join(token({"name": "a@x.test"}).split(".")[:2]), "malformed"),
    (9, None, "malformed"),
    (10, "Bearer", "malformed"),
    (11, "bearer " + token({"name": "a@x.test", "iss": "elsewhere"}, alg="HS384"), "valid"),
    (12, "Token  " + token({"name": "a@x.test"}, alg="HS512"), "valid"),
    (13, "Bearer " + token({"name": 7, "exp": NOW_S + 0.9}), "valid"),
    (14, "Bearer " + token({"name": "a@x.test", "exp": "0"}), "valid"),
    (15, "Bearer " + token({"name": "a@x.test", "exp": NOW_S - 0.5}), "expired"),
    (16, "Bearer " + b64(b"[1]") + "." + b64(b"{}") + ".c2ln", "malformed"),
    (17, "Bearer " + token({"name": "a@x.test"}) + "x!", "bad_signature"),
    (19, "Bearer " + token({"name": "a@x.test", "exp": 0, "iat": 0.5}), "valid"),
    (18, "Bearer " + token({"name": "a@x.test"}, alg="RS256"), "bad_alg"),
    *((20 + i, "Bearer " + signed(head, claims), status) for i, (head, claims, status) in enumerate([
        (b'{"alg":"HS256"}', b'{"name":"a"}', "valid"),
        (b'{"alg":"HS256"}', b'{"name":"a"} junk', "malformed"),
        (b'{"alg":"HS256"}', b'{"name":"a"}]', "malformed"),
        (b'{"alg":"HS256"}', b'{"name":"a"}{"name":"b"}', "malformed"),
        (b'{"alg":"HS256"}]', b'{"name":"a"}', "malformed"),
        (b'{"alg":"HS256"}', b'{"name":"a","name":"b"}', "valid"),
        (b'{"alg":"HS256"}', b'{"name":"a","name":"b"}]', "malformed"),
    ])),
]


def test_statuses_and_names(spark):
    df = spark.createDataFrame([(i, NOW, h) for i, h, _ in CASES],
                               "request_id bigint, ts timestamp_ntz, auth_header string")
    got = {r.request_id: r for r in audit_tokens(df, SECRET).collect()}
    assert {i: got[i].status for i, _, _ in CASES} == {i: s for i, _, s in CASES}
    assert got[1].name == "a@x.test" and got[3].name == "a@x.test"
    assert got[6].name is None and got[13].name is None


def test_plans_do_not_show_the_signing_key(spark):
    attempts = [(1, NOW, "a@x.test", "pw")]
    requests = spark.createDataFrame([(1, NOW, CASES[0][1])], "request_id bigint, ts timestamp_ntz, auth_header string")
    led = ledger(spark, ledger_users=[], login_attempts=attempts)
    for df in (audit_tokens(requests, SECRET), accounts.login_responses.on(led, SECRET, "iss")):
        plans = df._jdf.queryExecution().toString().lower()
        for pads in (hmac_pads(SECRET, alg) for alg in HASHES):
            for pad in pads:
                assert pad[:16].hex() not in plans and str(list(pad[:8]))[1:-1] not in plans
        assert SECRET not in plans


def test_long_secret_is_hashed_first(spark):
    for alg in HASHES:
        header = "Bearer " + token({"name": "n"}, alg=alg, secret=LONG_SECRET)
        df = spark.createDataFrame([(1, NOW, header)],
                                   "request_id bigint, ts timestamp_ntz, auth_header string")
        assert audit_tokens(df, LONG_SECRET).first().status == "valid", alg


def test_login_tokens_verify_with_python_hmac(spark):
    users = [("AAAAAAAA-0000-4000-8000-000000000001", "N", "a<b>&c@x.test", "pw", False)]
    attempts = [(1, NOW, "A<b>&c@x.test ", "pw"), (2, NOW, "a<b>&c@x.test", "no")]
    led = ledger(spark, ledger_users=users, login_attempts=attempts)
    rows = {r.attempt_id: r for r in accounts.login_responses.on(led, SECRET, "iss-1").collect()}
    assert rows[2].status == 401 and rows[2].token is None and rows[2].user_key is None
    head, body, sig = rows[1].token.split(".")
    expected = b64(hmac.new(SECRET.encode(), f"{head}.{body}".encode(), hashlib.sha256).digest())
    assert sig == expected
    raw = base64.urlsafe_b64decode(body + "=" * (-len(body) % 4)).decode()
    assert raw == ('{"name":"A\\u003cb\\u003e\\u0026c@x.test ","exp":%d,"iat":%d,"iss":"iss-1"}'
                   % (NOW_S + 3600, NOW_S))
    assert json.loads(base64.urlsafe_b64decode(head + "==")) == {"alg": "HS256", "typ": "JWT"}
    df = spark.createDataFrame([(1, NOW, "Bearer " + rows[1].token)],
                               "request_id bigint, ts timestamp_ntz, auth_header string")
    assert audit_tokens(df, SECRET).first().status == "valid"
