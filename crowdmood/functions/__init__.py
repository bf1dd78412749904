"""Column expressions: text cleaning, search terms, time conversions, rules and scorers."""
