"""Structured Streaming jobs that incrementally update a store's tables as scraped data arrives.

Batches can arrive weeks late and must still be processed, so no job uses a watermark. The final tables are
independent of micro-batch boundaries, arrival order and restarts.
"""
