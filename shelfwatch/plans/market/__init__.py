"""Market shares, price bands and comparisons of brands and products."""
