"""The lending ledger: transforms the raw event log into daily balances and the data mart."""
