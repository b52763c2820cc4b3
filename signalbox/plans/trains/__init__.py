"""Train operations reports and models: headways, trips, breakdowns and running times."""
