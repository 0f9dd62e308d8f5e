"""DataFrame operators: derivation, quality rules, reshaping, reports and models."""
