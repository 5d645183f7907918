"""Column expressions: text comparison, identifiers, timestamps, aggregates and run parameters."""
