"""Path and file-name rules as Column expressions.

Landed files live at ``<gateway>/in/<YYYY-MM-DD>/<name>``; a gateway writes its
routes to ``<gateway>/out/<route>/``. The stream skips hidden and in-flight files
the way Spark's file sources do: names starting with ``_`` or ``.``, and names
ending in ``._COPYING_``. Names ending in ``.tmp`` are read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def basename(path: Column) -> Column:
    """The part of a path after its last slash, unchanged (no decoding)."""
    return F.substring_index(path, "/", -1)


def parent(path: Column) -> Column:
    """A path without its last segment and the slash before it."""
    return F.regexp_replace(path, "/[^/]*$", "")


def ancestors(path: Column) -> Column:
    """Every folder above a path, from the root down."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.array_join(F.slice(parts, 1, i), "/"))


def gateway(path: Column) -> Column:
    """The path up to, not including, its first ``/in/``."""
    return F.substring_index(path, "/in/", 1)


def landing_day(path: Column) -> Column:
    """The date of the ``YYYY-MM-DD`` folder right after ``/in/``."""
    return F.to_date(F.regexp_extract(path, r"/in/([^/]+)/", 1), "yyyy-MM-dd")


def hidden_reason(path: Column) -> Column:
    """Why the file stream never reads a file: underscore, dot, copying; else null."""
    name = basename(path)
    return (
        F.when(name.startswith("_"), F.lit("underscore"))
        .when(name.startswith("."), F.lit("dot"))
        .when(name.endswith("._COPYING_"), F.lit("copying"))
    )


def is_read(path: Column) -> Column:
    """True for files the stream reads (``hidden_reason`` is null)."""
    return hidden_reason(path).isNull()


def percent_decode(path: Column) -> Column:
    """Decode a logged file URI: ``%20`` is a space, ``%25`` is ``%``, ``+`` stays ``+``.

    Logs written by Spark's file source percent-encode paths but leave ``+`` as is,
    while URL decoding would turn it into a space; so ``+`` is protected first.
    Malformed escapes leave the path as written.
    """
    return F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)


def routed_name(name: Column, route: Column, token: str = "mobile") -> Column:
    """A file name with every literal, case-sensitive ``token`` replaced by the route."""
    return F.replace(name, F.lit(token), route)


def route_target(source_path: Column, route: Column, token: str = "mobile") -> Column:
    """``<gateway>/out/<route>/<name with token replaced>``; only the file name changes."""
    return F.concat_ws("/", gateway(source_path), F.lit("out"), route, routed_name(basename(source_path), route, token))


def strip_trailing_slash(path: Column) -> Column:
    """A directory without one trailing slash."""
    return F.when(path.endswith("/"), path.substr(F.lit(1), F.length(path) - 1)).otherwise(path)
