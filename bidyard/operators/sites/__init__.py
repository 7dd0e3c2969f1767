"""Site selection for new shops based on sales history."""
