"""Query plans: rollups, analytical queries, reports and dashboard datasets."""
