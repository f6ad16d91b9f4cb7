"""Column expressions: text parsing, outcome flags and display formatting."""
