"""Query plans that transform the five source tables into the sales fact table and data marts."""
