"""Pluggable model calls: text embedding and answer generation.

Models are plain Python objects shipped to executors; Spark partitions the
texts and each task calls the model on batches, under a per-task share of
the request budget and with retries on throttling.
"""
