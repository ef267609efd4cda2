"""General DataFrame operators: dedup, ranking, measures, cohorts, quantiles, checks."""
