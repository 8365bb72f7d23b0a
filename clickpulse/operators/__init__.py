"""DataFrame operators: validity, sessionizing, session reports, metrics, late data and the run ledger."""
