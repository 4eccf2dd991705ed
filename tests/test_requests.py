import random

import pytest

from fileledger.functions.pyhelpers import body_id
from fileledger.operators.requests import parse_requests

BODIES = [
    (1, '{"id": "AAAAAAAA-0000-4000-8000-000000000001"}', "AAAAAAAA-0000-4000-8000-000000000001"),
    (2, '{"ID": "abc"}', "abc"),
    (3, "{}", None),
    (4, '{"id": ""}', None),
    (5, '{"id":', None),
    (6, '{"id": 33}', None),
    (7, None, None),
    (8, '["id"]', None),
    (9, '{"id": "a", "ID": "b"}', "b"),
    (10, '{"id": "a", "id": "b"}', "b"),
    (11, '{"Id": "x", "other": 1}', "x"),
    (12, '{"id": " spaced "}', " spaced "),
    (13, '{"id": null}', None),
    (14, '"id"', None),
    (15, '{"id": "b", "ID": 5}', None),
    (16, '{"id": "x"} junk', None),
    (17, '{"id": "x"}{"id": "y"}', None),
    (18, '{"id": "x"}]', None),
    (19, '{"id": "x"}, 1]', None),
    (20, '{"id": "x"}, "y"', None),
    (21, ' {"id": "x"}\n', "x"),
    (22, "", None),
    (23, '{"id": "x", "id": "y"} junk', None),
]


@pytest.mark.parametrize("request_id,body,expected", BODIES)
def test_body_id(request_id, body, expected):
    assert body_id(body) == expected


def test_parse_requests_matches_python_reader(spark):
    df = spark.createDataFrame([(i, b) for i, b, _ in BODIES], "request_id bigint, body string")
    got = {r.request_id: (r.id, r.is_valid) for r in parse_requests(df).collect()}
    assert got == {i: (e, e is not None) for i, _, e in BODIES}


def test_readers_agree_on_random_bodies(spark):
    pieces = ['{', '}', '"id"', '"Id"', ':', ',', '"x"', '""', 'null', '5', '[', ']', ' ', '{"id":"a"}', '"b":1']
    rng = random.Random(4)
    bodies = ["".join(rng.choices(pieces, k=rng.randint(1, 9))) for _ in range(4000)]
    bodies += ['{"id":"a"' + "".join(rng.choices(pieces, k=rng.randint(1, 4))) for _ in range(2000)]
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id bigint, body string")
    got = {r.request_id: r.id for r in parse_requests(df).collect()}
    assert got == {i: body_id(body) for i, body in enumerate(bodies)}
    assert sum(value is not None for value in got.values()) > 50
