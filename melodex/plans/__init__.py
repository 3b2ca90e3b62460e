"""Plans: the bronze, silver and gold models, reports and the daily pipeline."""
