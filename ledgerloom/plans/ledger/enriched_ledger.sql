SELECT * EXCLUDE (event_index) FROM ${ledger_entries}
