"""Readers: typed table scans and parsers for landed feed payloads."""
