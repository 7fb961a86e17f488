"""Structured Streaming jobs that keep tables up to date from the change feeds.

Feeds have at-least-once, unordered delivery, and late events must not be dropped. The jobs therefore
avoid Spark's state store, where state could never be evicted. Each job is an idempotent sink that
compares a micro-batch with its own stored tables to determine what is new.
"""
