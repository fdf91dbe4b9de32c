"""Shared column expressions for parsing and normalising raw feed values consistently."""
