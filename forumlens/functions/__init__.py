"""Column expressions shared by the operators: identities, text rules, keyword tests, scores."""
