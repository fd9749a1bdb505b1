"""DataFrame-to-DataFrame transformations, independent of storage locations and publishing."""
