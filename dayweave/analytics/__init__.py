"""Read-only reports: the dashboard pages and the analyses of habits, correlations and heart rate."""
