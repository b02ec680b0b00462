"""Price, rating and market share analytics for scraped shop listings, built on PySpark."""

__version__ = "0.1.0"
