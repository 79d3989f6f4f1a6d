"""DataFrame transformations that take column roles from a ``MatchSpec`` and are independent of storage paths."""
