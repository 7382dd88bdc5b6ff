"""DataFrame transformations, independent of storage locations and triggers."""
