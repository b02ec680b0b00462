"""Native Spark column expressions for text parsing, HTML, JSON, names and timestamps."""
