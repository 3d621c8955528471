"""Data quality: standalone checks, check suites, column profiling and quarantine of rejected rows."""
