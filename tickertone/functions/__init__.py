"""Column expressions for text, timestamps, article keys, company names and scores."""
