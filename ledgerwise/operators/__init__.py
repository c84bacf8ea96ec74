"""DataFrame-to-DataFrame operators over the clean ledger, features and predictions."""
