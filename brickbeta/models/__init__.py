"""Statistical models of assets and house prices.

Per-asset computation is distributed across the cluster. Data collected on a single node is bounded by the date
range or a fixed parameter, and never grows with the number of assets.
"""
