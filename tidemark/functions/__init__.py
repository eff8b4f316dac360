"""Column expressions: payload checks and flattening, calendar labels and messages."""
