"""Readers for the landed feed responses, configuration tables and message log."""
