"""General-purpose DataFrame operators that are robust to key skew.

They follow a common pattern: pre-aggregate before the shuffle, add a time block to the shuffle
key, then handle block boundaries using small summaries or a short overlap.
"""
