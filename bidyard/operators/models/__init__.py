"""Models trained on historical auction and sales data."""
