"""Compute the mean label of each row's nearest neighbours using a spatially partitioned self-join."""

__all__ = []
