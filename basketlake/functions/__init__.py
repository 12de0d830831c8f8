"""Column functions: text normalisation, safe casts, dates and JSON field typing."""
