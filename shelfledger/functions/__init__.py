"""Column expressions for text, numbers, dates and stock jump detection."""
