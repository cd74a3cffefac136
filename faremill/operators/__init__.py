"""DataFrame transformations.

`joins`, `ordering`, `quantiles` and `vectors` are building blocks that stay balanced under heavy
key skew. The other modules use them to process trips, models and trials.
"""
