"""DataFrame transformations. None of them modify stored data."""
