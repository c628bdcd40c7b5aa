"""Registry of all predefined queries, keyed by name."""

import inspect

from gridcast.queries import (
    features,
    history,
    ingest,
    insights,
    live,
    models,
    pace,
    quality,
    scoring,
)

QUERIES = {
    name: function
    for module in (
        ingest,
        quality,
        pace,
        history,
        features,
        models,
        scoring,
        insights,
        live,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
