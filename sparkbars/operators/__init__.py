"""DataFrame-to-DataFrame operators: returns, features, checks, serving, upsert."""
