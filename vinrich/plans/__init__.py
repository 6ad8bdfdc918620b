"""Ready-made queries over the stored tables, and the composite enrichment flows."""
