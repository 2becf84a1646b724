"""DataFrame-to-DataFrame transformations and reports over events."""
