"""Readers for exports, JSON Lines files, relational databases and document stores."""
