"""DataFrame operators: temporal alignment, nested documents, relational helpers, upserts, ledger, positions."""
