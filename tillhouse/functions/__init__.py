"""Column expressions for cleaning, exact arithmetic, calendar attributes and value standardization."""
