"""DataFrame operators: cleaning, quality, validation, analytics, listing, mutations, ledger."""
