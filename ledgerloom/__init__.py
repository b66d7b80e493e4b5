"""Spark jobs that turn blockchain event logs into lending ledgers, balances and reports."""

__version__ = "0.1.0"
