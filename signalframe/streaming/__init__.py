"""Structured Streaming jobs over delivered candles and trades."""
