"""DataFrame -> DataFrame operators. None of them collects data to the
driver; each returns a lazy plan for Catalyst to optimise."""
