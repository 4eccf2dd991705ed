"""Access-scoped reporting over a ledger of files exchanged with trading partners.

The library is a set of DataFrame-to-DataFrame functions built from Spark's
built-in expressions:

* ``sources``   read the ledger tables with fixed schemas (Parquet or JDBC).
* ``functions`` column expressions: GUID keys, text rendering, JSON records,
  base64url and HMAC pieces of bearer tokens.
* ``operators`` reusable relational steps: active grants, the listing joins,
  required-field checks, request parsing, credential matching.
* ``plans``     end-to-end jobs (listings, exports, audits, delivery and volume
  reports) that take ``(spark, source, ...)`` and return a DataFrame.
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
