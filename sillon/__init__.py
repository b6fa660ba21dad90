"""sillon: farm analytics on Spark DataFrames.

Cleans daily station weather, joins it to crop cycles, soil analyses and
market prices, derives agronomic and financial indicators, raises alerts,
serves reports and profiles, and trains yield, segmentation, price and
anomaly models, all as DataFrame jobs that scale with the data.
"""

__version__ = "0.1.0"
