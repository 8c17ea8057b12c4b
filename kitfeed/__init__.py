"""kitfeed: channel stock feed for a parts retailer, built on Spark DataFrames.

From live stock records, a product catalogue, kit bills of materials and
channel listings, the library works out how many units of each part or
assembled kit can be offered, applies de-stock, cap and block rules, and
publishes one quantity per single-unit listing as a channel feed.
"""

__version__ = "0.1.0"
