"""Reports on positions, rates, users, transfers, protocols and blocks."""
