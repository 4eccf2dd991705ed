"""Fixed schemas of the eight ledger tables.

Every column is declared nullable: what is *required* is a property of a
record type (see ``fileledger.operators.records``), checked explicitly rather
than enforced by the reader, so that incomplete rows can be set aside instead
of failing a whole scan.
"""

from pyspark.sql import types as T

S = T.StringType()
B = T.BooleanType()
L = T.LongType()
TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LEDGER_USERS = _struct(
    ("NaesbUserKey", S), ("Name", S), ("Email", S), ("Password", S), ("IsAdmin", B),
)

USER_GRANTS = _struct(("NaesbUserKey", S), ("UsKey", S), ("Inactive", B))

US_ORGS = _struct(("UsKey", S), ("Name", S))

THEM_PARTNERS = _struct(("ThemKey", S), ("Name", S))

INBOUND_FILES = _struct(
    ("InboundFileKey", S), ("InboundFileId", L), ("UsKey", S), ("UsCommonCode", S),
    ("ThemKey", S), ("ThemCommonCode", S), ("Filename", S), ("Plaintext", S),
    ("Ciphertext", S), ("ReceivedAt", TS), ("TransactionId", S), ("Processed", B),
)

OUTBOUND_FILES = _struct(
    ("OutboundFileKey", S), ("OutboundFileId", L), ("UsKey", S), ("UsCommonCode", S),
    ("ThemKey", S), ("ThemCommonCode", S), ("Filename", S), ("Plaintext", S),
    ("Ciphertext", S), ("CreatedAt", TS), ("Attempt1At", TS), ("Attempt2At", TS),
    ("Attempt3At", TS), ("Receipt", S), ("Result", S), ("Escalated", B),
    ("EscalatedAt", TS), ("Debug", B), ("EmpowerOutgoingEdiFileKey", S),
    ("DoNotSend", B), ("LastLocation", S), ("Ciphered", B), ("Posted", B),
)

LOGIN_ATTEMPTS = _struct(("attempt_id", L), ("ts", TS), ("email", S), ("password", S))

API_REQUESTS = _struct(
    ("request_id", L), ("ts", TS), ("route", S), ("auth_header", S), ("body", S),
)

SCHEMAS = {
    "ledger_users": LEDGER_USERS,
    "user_grants": USER_GRANTS,
    "us_orgs": US_ORGS,
    "them_partners": THEM_PARTNERS,
    "inbound_files": INBOUND_FILES,
    "outbound_files": OUTBOUND_FILES,
    "login_attempts": LOGIN_ATTEMPTS,
    "api_requests": API_REQUESTS,
}

# The ledger's own tables, which a snapshot of it holds.
LEDGER_TABLES = tuple(SCHEMAS)

# Tables beside the ledger: the grants at an earlier time, and partners' receipts.
SCHEMAS["user_grants_before"] = USER_GRANTS
SCHEMAS["delivery_receipts"] = _struct(
    ("receipt_id", L), ("ReceivedAt", TS), ("OutboundFileKey", S), ("Receipt", S))

# The column whose equal values mark copies of one record in each table that
# has such a key (rows equal in it are identical).
RECORD_KEYS = {
    "ledger_users": "NaesbUserKey",
    "us_orgs": "UsKey",
    "them_partners": "ThemKey",
    "inbound_files": "InboundFileKey",
    "outbound_files": "OutboundFileKey",
    "login_attempts": "attempt_id",
    "api_requests": "request_id",
}
