"""DataFrame-to-DataFrame operators.  Column names are parameters, and every
operator works on batch and streaming DataFrames alike unless it says not."""
