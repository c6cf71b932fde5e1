"""Statistical models, each fitted from a few sufficient statistics aggregated in Spark."""
