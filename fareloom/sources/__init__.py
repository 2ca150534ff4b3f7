"""Readers for trip and reference data, and writers for job output."""
