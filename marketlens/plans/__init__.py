"""Multi-report runs: the dashboard export, headline figures and the nightly refresh."""
