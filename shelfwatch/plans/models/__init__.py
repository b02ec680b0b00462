"""Models trained on the catalog, each with a holdout set for evaluation."""
