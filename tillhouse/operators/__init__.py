"""DataFrame transformations that neither depend on input paths nor write output tables."""
