from pyspark.sql import functions as F
from fileledger.operators.entitlements import active_grants
from fileledger.plans import listings
from fileledger.sources import Ledger
from tests.builders import O1, U1, U2, U3, base_ledger


def keys(df, col="InboundFileKey"):
    return sorted(r[col][-1] for r in df.collect())


def test_active_grants_null_flag_is_not_active(spark):
    led = base_ledger(spark)
    rows = listings.active_grants.on(led, U1).collect()
    assert [(r.UsKey, r.Inactive) for r in rows] == [(O1, False)]


def test_invalid_key_gives_no_rows_never_all(spark):
    led = base_ledger(spark)
    assert active_grants(led.user_grants, None).count() == 0
    assert listings.inbound_listing.on(led, "").count() == 0
    assert listings.inbound_listing.on(led, "*").count() == 0


def test_lower_case_key_gives_same_rows(spark):
    led = base_ledger(spark)
    upper = listings.inbound_listing.on(led, U1).collect()
    lower = listings.inbound_listing.on(led, U1.lower()).collect()
    assert sorted(map(tuple, upper)) == sorted(map(tuple, lower))


def test_listing_joins_inner_and_drops_unknown_parties(spark):
    led = base_ledger(spark)
    # U1: active on O1 only (O2 grant has a NULL flag); P9 and NULL/unknown orgs drop out.
    assert keys(listings.inbound_listing.on(led, U1)) == ["1", "2"]
    rows = {r.InboundFileKey[-1]: r for r in listings.inbound_listing.on(led, U1).collect()}
    assert rows["2"].ThemName is None and rows["1"].UsName == "Org One"


def test_inactive_user_sees_nothing(spark):
    assert listings.inbound_listing.on(base_ledger(spark), U2).count() == 0


def test_repeated_grant_repeats_files(spark):
    # U3 holds the same active grant twice: each visible file comes out twice.
    assert keys(listings.inbound_listing.on(base_ledger(spark), U3)) == ["1", "1", "2", "2"]


def test_deactivating_a_grant_never_adds_rows(spark):
    led = base_ledger(spark)
    before = listings.inbound_listing.on(led, U1).count()
    grants = led.user_grants.withColumn(
        "Inactive", F.when(F.col("UsKey") == O1, F.lit(True)).otherwise(F.col("Inactive")))
    tables = {name: led.table(name) for name in ("inbound_files", "us_orgs", "them_partners")}
    after = Ledger.of(spark, user_grants=grants, **tables)
    assert listings.inbound_listing.on(after, U1).count() <= before


def test_listing_plan_pushes_key_and_has_no_python(spark, data_root):
    df = listings.inbound_listing(spark, f"{data_root}/sf0.001", user_key=U1)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(NaesbUserKey," in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_user_visibility_counts_equal_listing_sizes(spark):
    led = base_ledger(spark, ledger_users=[(U1, "A", "a@x.test", "p", False),
                                           (U2, "B", "b@x.test", "p", False),
                                           (U3, "C", "c@x.test", "p", True)])
    counts = {r.NaesbUserKey: r.inbound_rows for r in listings.user_visibility_counts.on(led).collect()}
    for user in (U1, U2, U3):
        assert counts[user] == listings.inbound_listing.on(led, user).count()


def test_all_users_entitlements_counts_paths(spark):
    rows = listings.all_users_entitlements.on(base_ledger(spark)).where("direction = 'inbound'").collect()
    paths = {(r.NaesbUserKey, r.file_key[-1]): r.n_paths for r in rows}
    assert paths[(U3, "1")] == 2 and paths[(U1, "1")] == 1
    assert (U2, "1") not in paths


def test_batch_listing_is_the_union_of_one_user_listings(spark, data_root):
    source = f"{data_root}/sf0.001"
    batch = listings.batch_inbound_listing(spark, source).collect()
    parsed = {r.request_id: r.id for r in listings.request_parse(spark, source).collect()}
    by_request = {}
    for r in batch:
        by_request.setdefault(r.request_id, []).append(tuple(r)[1:])
    for request_id, rows in list(by_request.items())[:5]:
        single = listings.inbound_listing(spark, source, user_key=parsed[request_id]).collect()
        assert sorted(rows) == sorted(map(tuple, single))
