"""Column expressions. Each function takes column names and returns a ``Column``."""
