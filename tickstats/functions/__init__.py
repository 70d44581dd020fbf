"""Column expressions shared by the jobs: text fields, numerals, times, JSON."""
