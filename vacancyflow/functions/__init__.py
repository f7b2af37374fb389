"""Column expressions for timestamps, salaries, labels, titles, file names and JSON strings."""
