"""DataFrame-in, DataFrame-out survival operators."""
