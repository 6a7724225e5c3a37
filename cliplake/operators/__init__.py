"""DataFrame-to-DataFrame transformations that do not depend on table names or the current time."""
