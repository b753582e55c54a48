"""Gold layer: the star schema, investigation queue and KPIs for the current run."""
