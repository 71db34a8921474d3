"""finmart: a Spark-native finance reporting mart.

Filters and sums wide profit-and-loss lines across actual, budget and
forecast scenarios, summarises the volume, price and currency effects behind
sales growth, labels them from company and product master data, and stacks
both into one reporting table that is refreshed by keyed delete-then-insert.
"""

__version__ = "0.1.0"
