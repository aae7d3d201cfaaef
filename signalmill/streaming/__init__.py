"""Structured Streaming jobs that keep the tables and the message log current."""
