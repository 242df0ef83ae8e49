"""DataFrame transformations for the seed, sync and alert pipelines."""
