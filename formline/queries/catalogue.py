"""Registry of all predefined queries, keyed by name."""

import inspect

from formline.queries import (
    cleaning,
    features,
    form,
    loading,
    models,
    profiling,
    quality,
    results,
    shaping,
    streams,
    team_stats,
)

_MODULES = (
    loading,
    cleaning,
    shaping,
    team_stats,
    form,
    features,
    results,
    profiling,
    quality,
    streams,
    models,
)

QUERIES = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
