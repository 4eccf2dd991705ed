"""End-to-end jobs over the ledger.

Every job is a function of a :class:`~fileledger.sources.Ledger` and its
parameters, wrapped so that it can also be called as
``job(spark, source, **params)`` with ``source`` a folder of Parquet tables.
"""
