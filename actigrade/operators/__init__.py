"""DataFrame-to-DataFrame transformations. Reading and writing files is left to the caller."""
