"""Ingest saved pages, landing files and scraped text records as typed listings."""
