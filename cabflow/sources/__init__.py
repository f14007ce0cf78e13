"""Readers and writers: trip feeds and tables, the grid map, reports, audit stamps."""
