"""Customer, product, returns and shipping analyses that supplement the report."""
