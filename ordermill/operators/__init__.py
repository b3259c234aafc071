"""DataFrame-to-DataFrame operators: master table, reports, checks, analytics."""
