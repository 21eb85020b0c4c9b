"""A nearest-neighbour join that uses spatial partitioning to avoid comparing all pairs of rows."""
