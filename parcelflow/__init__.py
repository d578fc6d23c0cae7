"""Property-sale analytics on Spark: landing, merges, star schema, quality and ledger."""
