"""Personal-finance analytics on Spark: ledgers, budgets, imports, reports and a transaction categorizer."""
