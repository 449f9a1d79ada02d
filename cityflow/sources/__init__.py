"""Readers for landing tables, and parsers that convert their JSON, CSV and text into typed rows."""
