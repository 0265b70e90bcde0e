"""DataFrame-to-DataFrame operators of the ranking and its reports."""
