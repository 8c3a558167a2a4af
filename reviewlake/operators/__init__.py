"""DataFrame-to-DataFrame steps: cleaning, reports, features, evaluation and training."""
