"""Registry of built-in queries by name. Each takes a SparkSession and an input data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cabstand.analytics import queries as analytics
from cabstand.cleaning import queries as cleaning
from cabstand.history import queries as history
from cabstand.marts import queries as marts
from cabstand.models import queries as models
from cabstand.network import queries as network
from cabstand.plans import queries as plans
from cabstand.quality import queries as quality
from cabstand.sketches import queries as sketches
from cabstand.sources import queries as sources

_MODULES = (
    sources,
    cleaning,
    marts,
    quality,
    plans,
    history,
    analytics,
    network,
    sketches,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
