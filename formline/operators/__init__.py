"""DataFrame operators. Each takes its columns and keys as arguments and works with `DataFrame.transform`."""
