"""DataFrame operators on change rows: filters, conflation, apply, budgets, key ranges, reconciliation."""
