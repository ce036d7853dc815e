"""Runnable jobs: each reads the tables under a base folder, composes
operators and returns a lazy DataFrame. Where a job's result can be stated
in plain SQL, the SQL sits beside it as a constant (DuckDB dialect, over
views named after the tables) and the tests compare the two."""
