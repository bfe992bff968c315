"""Warehouse storage and the load steps that write its tables."""
