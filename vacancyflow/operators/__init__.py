"""DataFrame transformations for the daily pipeline stages, and reusable skew-safe operators."""
