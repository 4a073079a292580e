"""Column expressions for numeric parsing, CSV parsing and battery formulas."""
