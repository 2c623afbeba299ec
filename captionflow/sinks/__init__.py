"""Sinks: manifest text files, captions CSV files and tables."""
