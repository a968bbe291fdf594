"""Object key and delivery path rules, as column expressions.

Keys are paths relative to the store root, such as ``inbound/<sender>/<day>/<batch>/<file>``.
All comparisons are exact and byte-wise: case, spaces and Unicode matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_SUFFIX = ".json"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_key(key: Column | str) -> Column:
    """Keys that name JSON files: ending in ``.json``, case-sensitive."""
    return col_(key).endswith(JSON_SUFFIX)


def folder_of(key: Column | str) -> Column:
    """The key without its last ``/`` and what follows (``a/b/`` gives ``a/b``); ``''`` at the root."""
    k = col_(key)
    return F.when(F.instr(k, "/") > 0, F.regexp_extract(k, r"(?s)^(.*)/[^/]*$", 1)).otherwise(F.lit(""))


def sender_code_of(key: Column | str) -> Column:
    """The second ``/``-separated segment of a key, or null when there is none."""
    return F.get(F.split(col_(key), "/"), 1)


def ancestor_folders(key: Column | str) -> Column:
    """Every location whose listing covers the key: each prefix that ends right before a ``/``.

    ``a/b/c.json`` gives ``[a, a/b]``.  Turning the prefix test ``key LIKE location || '/%'``
    into membership in this array lets the covering test run as an equi-join.
    """
    parts = F.split(col_(key), "/")
    return F.transform(upto(F.size(parts) - 1), lambda i: F.array_join(F.slice(parts, 1, i), "/"))


def upto(n: Column) -> Column:
    """``[1, 2, ..., n]``, empty when ``n < 1`` (``sequence(1, 0)`` would count down)."""
    return F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


def self_locations(key: Column | str) -> Column:
    """Locations that name the key itself: the key, and the key without ``.json``."""
    k = col_(key)
    return F.when(is_json_key(k), F.array(k, F.regexp_replace(k, r"\.json$", ""))).otherwise(F.array(k))


def strip_one_trailing_slash(loc: Column | str) -> Column:
    return F.regexp_replace(col_(loc), "/$", "")


# Statuses given to an upload request, in the order they are tested.
DELIVERY_MISSING_FIELD = "missing_field"
DELIVERY_INVALID_PATH = "invalid_path"
DELIVERY_OK = "ok"


def delivery_status(folder_name: Column | str, file_name: Column | str) -> Column:
    """``missing_field`` if a name is null, ``invalid_path`` if the folder holds ``//``, else ``ok``.

    Empty strings pass, and ``//`` in the file name passes: only the folder is checked.
    """
    fo, fi = col_(folder_name), col_(file_name)
    return (
        F.when(fo.isNull() | fi.isNull(), F.lit(DELIVERY_MISSING_FIELD))
        .when(fo.contains("//"), F.lit(DELIVERY_INVALID_PATH))
        .otherwise(F.lit(DELIVERY_OK))
    )


def delivery_key(folder_name: Column | str, file_name: Column | str) -> Column:
    """The object key an upload would write, or null for a rejected request.

    Folder: one leading ``/`` removed, a trailing ``/`` added if missing.  File: every ``/``
    removed when it starts with ``/``, else unchanged.  No trimming or case change.
    """
    fo, fi = col_(folder_name), col_(file_name)
    folder = F.regexp_replace(fo, "^/", "")
    folder = F.when(folder.endswith("/"), folder).otherwise(F.concat(folder, F.lit("/")))
    file = F.when(fi.startswith("/"), F.replace(fi, F.lit("/"), F.lit(""))).otherwise(fi)
    return F.when(delivery_status(fo, fi) == DELIVERY_OK, F.concat(folder, file))
