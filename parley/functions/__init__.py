"""Column expressions shared by the operators: patterns, text, stamps, calendar."""
