"""DataFrame-in, DataFrame-out operators of the catalogue jobs."""
