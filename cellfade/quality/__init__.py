"""Data quality reports on files and on landed readings."""
