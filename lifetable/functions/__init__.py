"""Column expressions: grade rules, statistical tails and label formatting."""
