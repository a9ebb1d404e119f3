"""DataFrame-to-DataFrame operators.  None of them writes; the job layer does."""
