"""DataFrame-to-DataFrame operators: indicators, signals, accounting, selection, quality."""
