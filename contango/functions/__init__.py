"""Column expressions: contract codes, manifest addresses, chart labels, titles and candles."""
