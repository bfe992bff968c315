"""Skew-resistant DataFrame operators that keep partitions balanced when one key has a large share of the rows."""
