"""Reusable DataFrame transformations.

Two properties make them robust to data skew: quotes are partially aggregated before any shuffle by asset, and after
aggregation each asset has at most one row per calendar day or month, regardless of its quote count.
"""
