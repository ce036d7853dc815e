"""Incremental versions of the cleaning, period-sales and catalog jobs,
built on Structured Streaming. Every sink is idempotent per micro-batch
(each batch writes its own folder, replaced on replay), and progress lives
in the query's checkpoint, so a stopped query resumes without loss or
double counting."""
