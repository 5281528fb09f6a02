"""Reusable distributed operators: versioning, joins, ordered scans, sketches, graphs."""
