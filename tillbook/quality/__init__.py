"""Data quality reports that identify issues, their source and when they first appeared."""
