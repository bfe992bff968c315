"""Batch jobs for loading, recovery, validation and export."""
