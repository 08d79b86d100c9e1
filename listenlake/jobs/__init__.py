"""Batch jobs that write to the warehouse tables. Each is safe to interrupt at any point and rerun."""
