"""Jobs that load listings into the five catalog tables and maintain those tables."""
