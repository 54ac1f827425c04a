"""Column expressions and run-clock helpers shared by all operators."""
