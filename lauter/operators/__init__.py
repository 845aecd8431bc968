"""DataFrame-to-DataFrame transformations with no dependency on the data lake."""
