"""The pseudonymised copy. Accounts, passwords, secrets and tokens are made up for the test."""

import datetime as dt
import hashlib
import hmac

from fileledger.plans.pseudonyms import ledger_pseudonymised_copy
from fileledger.sources.snapshots import read_current
from tests.builders import O1, U1, U2, ledger
from tests.test_tokens import SECRET, token

T = dt.datetime(2025, 4, 1, 10, 0, 0)
SALT = "made-up salt"


def pseudonym(kind, value):
    return hmac.new(SALT.encode(), f"{kind} {value}".encode(), hashlib.sha256).hexdigest()


def made_up_ledger(spark):
    mine = "Bearer " + token({"name": "A@x.test "})
    other = "Bearer " + token({"name": "nobody@x.test"})
    return ledger(
        spark,
        ledger_users=[(U2, "N", "a@x.test", "pw-one", False), (U1, "N", "A@X.test", "pw-two", True),
                      ("AAAAAAAA-0000-4000-8000-000000000007", "N", None, None, None)],
        user_grants=[(U1, O1, False), (U2, O1, None)],
        login_attempts=[(1, T, "a@x.test", "pw-one"), (2, T, "a@x.test", "wrong"), (3, T, None, None)],
        api_requests=[(1, T, "/api/inboundfiles", mine, f'{{"id": "{U1.lower()}"}}'),
                      (1, T, "/api/inboundfiles", mine, f'{{"id": "{U1.lower()}"}}'),
                      (2, T, "/api/outboundfiles", mine, f'{{"id": "{U2}"}}'),
                      (3, T, "/api/inboundfiles", other, "{}"),
                      (4, T, "/api/login", None, None)])


def test_copy_keeps_all_links(spark, scratch):
    requests = ledger_pseudonymised_copy.on(made_up_ledger(spark), SECRET, SALT, scratch)
    login, first, second = pseudonym("login", "a@x.test"), pseudonym("key", U1), pseudonym("key", U2)
    assert sorted(map(tuple, requests.collect())) == [
        (1, T, "/api/inboundfiles", "valid", login, first, first),
        (2, T, "/api/outboundfiles", "valid", login, first, second),
        (3, T, "/api/inboundfiles", "valid", pseudonym("login", "nobody@x.test"), None, None),
        (4, T, "/api/login", "malformed", None, None, None)]
    tables = {name: {tuple(row) for row in read_current(spark, f"{scratch}/{name}").collect()}
              for name in ("accounts", "grants", "login_attempts")}
    assert tables["accounts"] == {
        (first, login), (second, login), (pseudonym("key", "AAAAAAAA-0000-4000-8000-000000000007"), None)}
    assert tables["grants"] == {(first, O1, False), (second, O1, None)}
    assert tables["login_attempts"] == {
        (1, T, login, second, True), (2, T, login, None, False), (3, T, None, None, False)}


def test_plan_hides_the_salt(spark, scratch):
    from fileledger.plans.pseudonyms import pseudonymised_tables
    for table in pseudonymised_tables(made_up_ledger(spark), SECRET, SALT).values():
        plan = table._jdf.queryExecution().toString()
        assert SALT not in plan and SECRET not in plan
