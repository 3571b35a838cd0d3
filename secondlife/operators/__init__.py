"""Table-level relational operators over the resale tables."""
