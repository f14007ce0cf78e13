"""DataFrame-to-DataFrame operators: cleaning, grid, windows, routes, reports."""
