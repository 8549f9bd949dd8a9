"""DataFrame-to-DataFrame transformations. Unused columns pass through unless the transformation aggregates."""
