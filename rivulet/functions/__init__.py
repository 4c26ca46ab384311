"""Column expressions: record parsing, text, time and user-defined functions."""
