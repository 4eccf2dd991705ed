"""Small hand-built ledgers for the tests. All keys, names, emails and
passwords here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from fileledger.sources import Ledger
from fileledger.sources.schemas import SCHEMAS

U1 = "AAAAAAAA-0000-4000-8000-000000000001"
U2 = "AAAAAAAA-0000-4000-8000-000000000002"
U3 = "AAAAAAAA-0000-4000-8000-000000000003"
O1 = "BBBBBBBB-0000-4000-8000-000000000001"
O2 = "BBBBBBBB-0000-4000-8000-000000000002"
O9 = "BBBBBBBB-0000-4000-8000-000000000009"  # not listed in us_orgs
P1 = "CCCCCCCC-0000-4000-8000-000000000001"
P2 = "CCCCCCCC-0000-4000-8000-000000000002"
P9 = "CCCCCCCC-0000-4000-8000-000000000009"  # not listed in them_partners

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def inbound_row(key, us, them, received=T0, plaintext="HDR|X|1|2|20250301120000\nTRL|0\n",
                ciphertext="ENC1:abc", transaction="T1", processed=False, file_id=1):
    return (key, file_id, us, "000000001", them, "000000002", f"{key[:4]}.edi", plaintext,
            ciphertext, received, transaction, processed)


def outbound_row(key, us, them, created=T0, a1=None, a2=None, a3=None, receipt=None, result=None,
                 escalated=False, escalated_at=None, debug=False, empower=None, do_not_send=False,
                 location=None, ciphered=True, posted=False, plaintext="HDR|Y\n",
                 ciphertext="ENC1:xyz", file_id=1, filename="out.edi"):
    return (key, file_id, us, "000000001", them, "000000002", filename, plaintext, ciphertext,
            created, a1, a2, a3, receipt, result, escalated, escalated_at, debug, empower,
            do_not_send, location, ciphered, posted)


def ledger(spark, **tables):
    frames = {name: frame(spark, name, rows) for name, rows in tables.items()}
    for name in SCHEMAS:
        frames.setdefault(name, frame(spark, name, []))
    return Ledger.of(spark, **frames)


def base_ledger(spark, **overrides):
    """Two organisations, two partners, three users and a few files."""
    tables = dict(
        user_grants=[(U1, O1, False), (U1, O2, None), (U2, O1, True), (U3, O1, False),
                     (U3, O1, False), (U3, O9, False)],
        us_orgs=[(O1, "Org One"), (O2, "Org Two")],
        them_partners=[(P1, "Partner One"), (P2, None)],
        inbound_files=[
            inbound_row("DDDDDDDD-0000-4000-8000-000000000001", O1, P1),
            inbound_row("DDDDDDDD-0000-4000-8000-000000000002", O1, P2),
            inbound_row("DDDDDDDD-0000-4000-8000-000000000003", O2, P1),
            inbound_row("DDDDDDDD-0000-4000-8000-000000000004", O1, P9),
            inbound_row("DDDDDDDD-0000-4000-8000-000000000005", None, P1),
            inbound_row("DDDDDDDD-0000-4000-8000-000000000006", O9, P1),
        ],
    )
    tables.update(overrides)
    return ledger(spark, **tables)
