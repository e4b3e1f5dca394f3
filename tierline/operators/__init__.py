"""DataFrame-to-DataFrame operators designed to handle skewed keys."""
