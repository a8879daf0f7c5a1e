"""Win, margin and goal models. They use only form features, which are available before a match."""
