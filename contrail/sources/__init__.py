"""Readers that turn stored tables and raw text into typed DataFrames."""
