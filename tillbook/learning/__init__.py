"""Models trained on the sales history and evaluated on held-out data."""
