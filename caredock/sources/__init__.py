"""Readers and writers: feeds, CSV, JDBC and stored warehouse tables."""
