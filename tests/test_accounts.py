import datetime as dt

from fileledger.plans import accounts
from tests.builders import ledger

# Accounts and credentials below are made up for the test.
K1 = "AAAAAAAA-0000-4000-8000-000000000001"
K2 = "AAAAAAAA-0000-4000-8000-000000000002"
K3 = "AAAAAAAA-0000-4000-8000-000000000003"
K4 = "AAAAAAAA-0000-4000-8000-000000000004"
USERS = [
    (K2, "Second", "Shared@Example.test", "pw-shared", False),
    (K1, "First", "shared@example.test ", "pw-shared", True),
    (K3, None, "noname@example.test", "pw-3", False),
    (K4, "Fourth", "four@example.test", "", False),
]
T = dt.datetime(2025, 5, 1, 8, 0, 0, 250000)
ATTEMPTS = [
    (1, T, "SHARED@example.test   ", "pw-shared"),  # case and trailing spaces ignored
    (2, T, " shared@example.test", "pw-shared"),    # a leading space matters
    (3, T, "shared@example.test", "PW-SHARED"),     # passwords compare exactly
    (4, T, "noname@example.test", "pw-3"),          # the winner has no Name
    (5, T, "four@example.test", ""),                # empty password never matches
    (6, T, None, "pw-shared"),
    (7, T, "shared@example.test", "pw-shared"),
    (7, T, "shared@example.test", "pw-shared"),     # a copy of attempt 7
]


def checked(spark):
    led = ledger(spark, ledger_users=USERS, login_attempts=ATTEMPTS)
    return {r.attempt_id: r for r in accounts.login_check.on(led).collect()}, led


def test_login_check_rules(spark):
    rows, _ = checked(spark)
    assert len(rows) == 7
    assert rows[1].authenticated and rows[1].NaesbUserKey == K1
    assert rows[1].Email == "shared@example.test " and rows[1].email == "SHARED@example.test   "
    assert rows[1].IsAdmin is False
    for failed in (2, 3, 4, 5, 6):
        r = rows[failed]
        assert not r.authenticated
        assert (r.NaesbUserKey, r.Name, r.Email, r.IsAdmin) == (None, None, None, None)


def test_no_output_holds_a_password(spark):
    _, led = checked(spark)
    for df in (accounts.login_check.on(led), accounts.user_profiles.on(led),
               accounts.user_directory_export.on(led)):
        assert not {"Password", "password"} & set(df.columns)
        assert "pw-shared" not in str(df.collect())


def test_session_claims_use_submitted_email_and_truncated_seconds(spark):
    _, led = checked(spark)
    rows = {r.attempt_id: r for r in accounts.session_claims.on(led, "issuer-x").collect()}
    assert set(rows) == {1, 7}
    expected = int(dt.datetime(2025, 5, 1, 8, 0, 0, tzinfo=dt.timezone.utc).timestamp())
    assert rows[1].iat == expected and rows[1].exp == expected + 3600
    assert rows[1].name == "SHARED@example.test   " and rows[1].iss == "issuer-x"


def test_epoch_seconds_ignore_session_zone(spark):
    _, led = checked(spark)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = {r.attempt_id: r.iat for r in accounts.session_claims.on(led, "i").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows[1] == int(dt.datetime(2025, 5, 1, 8, tzinfo=dt.timezone.utc).timestamp())


def test_shared_credentials_audit(spark):
    _, led = checked(spark)
    rows = accounts.shared_credentials_audit.on(led).collect()
    assert [(r.email_norm, r.n_accounts, r.n_passwords, r.winner_key) for r in rows] == [
        ("shared@example.test", 2, 1, K1)]


def test_failed_login_bursts_window_is_half_open(spark):
    base = dt.datetime(2025, 1, 1, 0, 0, 0)
    attempts = [(i, base + dt.timedelta(minutes=2 * i), "bad@example.test", "x") for i in range(6)]
    attempts.append((10, base + dt.timedelta(minutes=20), "bad@example.test ", "x"))
    led = ledger(spark, ledger_users=USERS, login_attempts=attempts)
    got = {r.attempt_id: r.failures_in_window for r in accounts.failed_login_bursts.on(led).collect()}
    # Attempt 4 at minute 8 sees minutes 0..8: five failures. Attempt 5 at minute 10
    # sees minutes 2..10 (minute 0 is exactly ten minutes before, so excluded).
    assert got == {4: 5, 5: 5}


def test_overlapping_sessions_counts_closed_intervals(spark):
    base = dt.datetime(2025, 1, 1, 0, 0, 0)
    users = [(K1, "First", "shared@example.test", "pw", False)]
    attempts = [(1, base, "shared@example.test", "pw"),
                (2, base + dt.timedelta(seconds=3600), "shared@example.test", "pw"),
                (3, base + dt.timedelta(seconds=7201), "shared@example.test", "pw")]
    led = ledger(spark, ledger_users=users, login_attempts=attempts)
    (row,) = accounts.overlapping_sessions.on(led).collect()
    assert (row.n_sessions, row.max_concurrent) == (3, 2)
    assert row.max_at == base + dt.timedelta(seconds=3600)


def test_hour_truncation_keeps_type_and_ignores_zone(spark):
    from pyspark.sql import functions as F

    from fileledger.functions.text import truncate_to_hour

    df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 59, 59, 999999),)], "ts timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = df.select(truncate_to_hour(F.col("ts")).alias("h")).first()
        kind = df.select(truncate_to_hour(F.col("ts")).alias("h")).schema["h"].dataType.simpleString()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.h == dt.datetime(2025, 3, 9, 2, 0, 0) and kind == "timestamp_ntz"


def test_login_check_can_be_stored_with_both_email_columns(spark, data_root, scratch):
    checked = accounts.login_check(spark, f"{data_root}/sf0.001")
    checked.write.parquet(f"{scratch}/checked")
    stored = checked.sparkSession.read.parquet(f"{scratch}/checked")
    assert stored.columns == ["attempt_id", "ts", "email", "authenticated", "NaesbUserKey", "Name", "Email", "IsAdmin"]
    assert sorted(map(str, stored.collect())) == sorted(map(str, checked.collect()))
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
