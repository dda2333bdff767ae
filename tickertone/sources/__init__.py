"""Readers and writers for input tables, raw responses, the news store, CSV files and extracts."""
