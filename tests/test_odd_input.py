"""No single row may stop a job, and text rules hold to the letter."""

import base64
import json
import random

import pytest
from pyspark.sql import functions as F
from fileledger.functions.text import email_norm, stripped
from fileledger.operators.requests import parse_requests
from fileledger.operators.tokens import audit_tokens
from tests.builders import T0
from tests.test_tokens import SECRET, token

# Request bodies made up for this test, with the id that each one asks for.
BODIES = [
    ('[{"a":1,"a":2}]', None),
    ('[["id","x"],["b",{"a":1,"a":2}]]', None),
    ('{"id":"\\ud800","ID":"\\ud800"}', "�"),
    ('{"id":"x","id":"y"}', "y"),
    ('{"id":"x","id":["y"]}', None),
    ('{"id":"x","ID":null}', "x"),
    ('{"id":7,"ID":"x"}', None),
    ('{"id":"x","Id":""}', None),
    ('{"b":{"id":"x","id":"y"}}', None),
    ("[" * 5000, None),
    ("\x00{}", None),
]


def test_odd_bodies_are_parsed_or_invalid(spark):
    rng = random.Random(5)
    noise = ["".join(rng.choice('{}[]":,idID\\u0ax \n') for _ in range(rng.randint(1, 25)))
             for _ in range(3000)]
    rows = [(i, body) for i, body in enumerate([b for b, _ in BODIES] + noise)]
    found = parse_requests(spark.createDataFrame(rows, "request_id int, body string")).collect()
    by_id = {r["request_id"]: r["id"] for r in found}
    assert len(found) == len(rows)
    assert [by_id[i] for i in range(len(BODIES))] == [wanted for _, wanted in BODIES]


def part(data):
    return base64.urlsafe_b64encode(data).decode().rstrip("=")


def test_odd_tokens_get_a_status(spark):
    good = "Bearer " + token({"name": "a"}, secret=SECRET)
    rng = random.Random(6)
    noise = [f"Bearer {part(rng.randbytes(9))}.{part(rng.randbytes(9))}.{part(rng.randbytes(9))}"
             for _ in range(500)]
    headers = [good, good + "\n", "Bearer _w.e30.c", *noise]
    rows = spark.createDataFrame([(i, h, T0) for i, h in enumerate(headers)],
                                 "i int, auth_header string, ts timestamp_ntz")
    status = {r["i"]: r["status"] for r in audit_tokens(rows, SECRET).collect()}
    assert (status[0], status[1], status[2]) == ("valid", "bad_signature", "malformed")
    assert {status[i] for i in range(3, len(headers))} == {"malformed"}


def test_a_token_with_repeated_claims_is_judged_by_the_last(spark):
    import hashlib
    import hmac

    signed = f'{part(json.dumps({"alg": "HS256"}).encode())}.{part(b"""{"name":"a","x":1,"x":2,"name":"b"}""")}'
    header = f"Bearer {signed}.{part(hmac.new(SECRET.encode(), signed.encode(), hashlib.sha256).digest())}"
    rows = spark.createDataFrame([(header, T0)], "auth_header string, ts timestamp_ntz")
    assert audit_tokens(rows, SECRET).select("status", "name").first() == ("valid", "b")


def test_white_space_rules(spark):
    row = spark.createDataFrame([(" \t OK\r\n", "A@x.test \t ", " A@x.test  ")], "r string, e string, f string")
    assert row.select(stripped(F.col("r")), email_norm(F.col("e")), email_norm(F.col("f"))).first() == (
        "OK", "a@x.test \t", " a@x.test")
