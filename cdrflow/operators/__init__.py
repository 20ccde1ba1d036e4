"""DataFrame-to-DataFrame steps: mediation, rating, lookup key checks, skew-aware joins."""
