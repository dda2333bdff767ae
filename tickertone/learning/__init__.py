"""Models trained on human labels and historical data from the store."""
