"""Models and heuristics fitted to the ledger and the base chain."""
