"""Declared-schema readers, cleaning rules and feature-table storage."""
