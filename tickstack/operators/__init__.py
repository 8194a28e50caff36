"""DataFrame transforms.  Each takes and returns a DataFrame and triggers no action, so jobs
compose them with ``DataFrame.transform`` and Catalyst optimises the whole plan."""
