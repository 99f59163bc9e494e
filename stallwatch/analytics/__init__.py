"""Reports over places, reviews and feeds.

Unless documented otherwise, `places` includes the `matched` flag and `reviews` holds current reviews
with a non-null id. Reviews can be heavily skewed towards one place or reviewer, so they are aggregated
before joining. If the row count per join key is still unbounded, the join is salted.
"""
