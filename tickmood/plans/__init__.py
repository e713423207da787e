"""Reports and batch jobs that compose operators, models and sinks into end-to-end pipelines."""
