"""Generic DataFrame operators: exact distributed ranking, sizing and summaries."""
