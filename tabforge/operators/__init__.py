"""DataFrame operators. Those that learn from data have separate fit and apply steps."""
