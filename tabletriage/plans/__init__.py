"""Ready-made jobs over business tables and landing folders, each a function of (spark, path)."""
