"""Rows that pair files with all users of their organisation are written by
organisation. All keys are made up for the tests."""

from pyspark.sql import functions as F

from fileledger.plans import listings
from tests.builders import P1, T0, frame, inbound_row, ledger, outbound_row

ORGS = [f"BBBBBBBB-0000-4000-8000-{i:012d}" for i in range(8)]
USERS = [f"AAAAAAAA-0000-4000-8000-{i:012d}" for i in range(8)]


def eight_orgs(spark):
    """Eight organisations with a user and forty files of each direction for each."""
    return ledger(
        spark, user_grants=[(user, org, False) for user, org in zip(USERS, ORGS)],
        us_orgs=[(org, "Org") for org in ORGS], them_partners=[(P1, "Partner")],
        inbound_files=[inbound_row(f"DDDDDDDD-0000-4000-8000-{i:012d}", ORGS[i % 8], P1) for i in range(320)],
        outbound_files=[outbound_row(f"EEEEEEEE-0000-4000-8000-{i:012d}", ORGS[i % 8], P1) for i in range(320)])


def most_users_in_a_file(spark, path):
    return spark.read.parquet(path).groupBy(F.input_file_name()).agg(
        F.countDistinct("NaesbUserKey").alias("n")).agg(F.max("n")).first()[0]


def test_entitlements_name_few_users_in_a_file(spark, scratch):
    rows = listings.all_users_entitlements.on(eight_orgs(spark))
    rows.write.parquet(f"{scratch}/rows")
    assert spark.read.parquet(f"{scratch}/rows").count() == 640
    assert most_users_in_a_file(spark, f"{scratch}/rows") <= 3


def listings_of_all(spark, job, direction):
    """The listings of one request by each user."""
    tables = eight_orgs(spark)
    tables._tables["api_requests"] = frame(spark, "api_requests", [
        (i, T0, f"/api/{direction}files", None, f'{{"id": "{user}"}}') for i, user in enumerate(USERS)])
    return job.on(tables)


def test_inbound_files_are_dealt_out_before_they_meet_requests(spark):
    rows = listings_of_all(spark, listings.batch_inbound_listing, "inbound")
    assert "rangepartitioning(UsKey" in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.count() == 320


def test_outbound_files_are_dealt_out_before_they_meet_requests(spark):
    rows = listings_of_all(spark, listings.batch_outbound_listing, "outbound")
    assert "rangepartitioning(UsKey" in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.count() == 320


def test_requests_for_one_large_organisation_are_answered_by_many_tasks(spark, scratch):
    tables = ledger(
        spark, user_grants=[(user, ORGS[0], False) for user in USERS],
        us_orgs=[(ORGS[0], "Org")], them_partners=[(P1, "Partner")],
        outbound_files=[outbound_row(f"EEEEEEEE-0000-4000-8000-{i:012d}", ORGS[0], P1) for i in range(2000)],
        api_requests=[(i, T0, "/api/outboundfiles", None, f'{{"id": "{USERS[i % 8]}"}}') for i in range(80)])
    listings.batch_outbound_listing.on(tables).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    assert rows.select("request_id", "OutboundFileKey").distinct().count() == rows.count() == 160_000
    written = [row["count"] for row in rows.groupBy(F.input_file_name()).count().collect()]
    assert max(written) <= 80_000
