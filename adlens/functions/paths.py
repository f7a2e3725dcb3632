"""Path expressions for image files found under campaign banner roots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path_of_origin(origin: Column) -> Column:
    """File path of an image URI: drop ``file:`` and percent-decode as UTF-8.

    The URIs keep '+' literal, so it is protected before decoding.
    """
    body = F.when(origin.startswith("file:"), origin.substr(F.lit(6), F.length(origin))).otherwise(
        origin
    )
    return F.try_url_decode(F.replace(body, F.lit("+"), F.lit("%2B")))


def with_trailing_slash(root: Column) -> Column:
    """A folder path that ends with exactly the '/' it was given or one added."""
    return F.when(root.endswith("/"), root).otherwise(F.concat(root, F.lit("/")))


def folder_prefixes(path: Column) -> Column:
    """Every prefix of a path that ends with '/', shortest first.

    ``/a/b/c.jpg`` gives ``['/', '/a/', '/a/b/']``.  Joining these to folder
    roots turns "path starts with root" into an equi-join.
    """
    parts = F.split(path, "/", -1)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
    )
    return F.when(F.size(parts) > 1, prefixes).otherwise(F.array().cast("array<string>"))
