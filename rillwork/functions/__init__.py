"""Column expressions for parsing, formatting and arithmetic, and user-defined SQL functions."""
