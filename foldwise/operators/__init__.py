"""DataFrame transformations and summary statistics."""
