"""DataFrame-to-DataFrame steps of the metric pipeline."""
