"""DataFrame-to-DataFrame jobs: slam events, features, tour results, reports, quality checks and ratings."""
