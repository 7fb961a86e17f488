"""Typed staging views, the two dimension tables and the fact table."""
