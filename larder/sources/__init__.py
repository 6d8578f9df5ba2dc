"""Readers for stored tables and uploaded demand files."""
