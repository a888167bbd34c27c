"""Column expressions: payload validation, time arithmetic, rules and text."""
