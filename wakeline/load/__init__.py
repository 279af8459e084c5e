"""A small framework for incrementally loading per-entity time series, and the feeds that use it."""
