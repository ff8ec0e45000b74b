"""Readers and writers: input tables, CSV export lines, warehouse tables and exports."""
