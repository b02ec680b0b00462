"""Entity resolution for brands and products, and matching of substitute products."""
