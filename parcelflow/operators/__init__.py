"""Table-level operators: merges, ledger bookkeeping, quality checks and profiles."""
