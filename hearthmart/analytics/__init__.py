"""Occupancy, revenue, labor, care and sales metrics."""
