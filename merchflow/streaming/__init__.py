"""Structured Streaming versions of the ledgers and the audit trail."""
