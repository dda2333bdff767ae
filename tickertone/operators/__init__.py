"""DataFrame transformations used by the update and report jobs."""
