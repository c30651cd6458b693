"""Accounting ledgers and their reconciliation with the warehouse."""
