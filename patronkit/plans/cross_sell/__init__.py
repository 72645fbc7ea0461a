"""The monthly cross-sell report: how many services new checking households adopt."""
