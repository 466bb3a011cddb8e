"""Parameterized reports, restricted to the communities the caller is authorized to access."""
