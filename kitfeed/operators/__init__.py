"""DataFrame operators of the feed: each takes and returns DataFrames."""
