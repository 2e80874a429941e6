"""Column expressions: conversions, the scoring model, totals, dates and text."""
