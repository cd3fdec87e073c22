"""Runnable jobs: each function takes a session and a tables folder and
returns the job's result DataFrame. SQL constants beside them state the same
results in plain SQL over the same tables, for testing."""
