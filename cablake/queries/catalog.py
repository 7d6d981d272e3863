"""Registry that maps query names to their functions."""

from inspect import getmembers, isfunction

from cablake.queries import cleaning, loading, models, places, quality, reports, streams

QUERIES = {
    name: function
    for module in (loading, cleaning, quality, reports, places, models, streams)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
