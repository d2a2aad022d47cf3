"""Plans: the star model and the jobs that load and report on it."""
