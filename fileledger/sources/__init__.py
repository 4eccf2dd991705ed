"""Table sources: fixed schemas and readers for the ledger tables."""

from fileledger.sources.schemas import SCHEMAS, LEDGER_TABLES
from fileledger.sources.readers import Ledger, load_ledger, read_table, read_jdbc_table

__all__ = ["SCHEMAS", "LEDGER_TABLES", "Ledger", "load_ledger", "read_table", "read_jdbc_table"]
