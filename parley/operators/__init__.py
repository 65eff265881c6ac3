"""DataFrame-in, DataFrame-out operators over exports and messages."""
