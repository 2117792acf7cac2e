"""Column expressions for money, text, dates and labels."""
