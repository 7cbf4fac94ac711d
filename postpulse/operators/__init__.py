"""DataFrame operators: filters, summaries, counting, geography, sketches, graphs and models."""
