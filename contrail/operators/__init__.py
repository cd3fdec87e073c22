"""DataFrame -> DataFrame operators over flight records."""
