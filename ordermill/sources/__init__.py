"""Readers for the raw tables and message streams."""
