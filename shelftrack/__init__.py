"""Spark-native engine for tracking shop listings and their prices.

From tables of captured listing pages it extracts product cards, works out
which pages and categories completed, keeps the latest sighting of each item,
merges those into a current catalog and appends a price history, as batch
jobs or incrementally with Structured Streaming.
"""
