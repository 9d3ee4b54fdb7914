"""Named queries and batch jobs composed from the operators."""
