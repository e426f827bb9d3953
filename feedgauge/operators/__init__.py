"""DataFrame-to-DataFrame transformations. Operators do not take paths or write output."""
