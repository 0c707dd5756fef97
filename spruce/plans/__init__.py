"""The road-accident recipes: cleaning, feature encoding, area enrichment,
dashboard reports and the restartable end-to-end run."""
