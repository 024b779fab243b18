"""DataFrame-to-DataFrame operators. None of them collects data or runs Python per row."""
