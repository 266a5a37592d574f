"""Shared corpus utilities: arrays, skew-resistant joins, ordering and connected components."""
