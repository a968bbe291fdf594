"""Strict reading of JSON bodies into Spark VARIANT values.

A body is readable when its bytes are valid UTF-8 and, after one leading byte-order mark,
hold exactly one standard JSON value amid white space.  The parser alone accepts trailing
content after the first value, so a body is read as the first element of an array that ends
with the body's own hash: only a single value leaves exactly those two elements.  Single quotes,
``NaN``, leading zeros and raw control characters are rejected by the strict parser.  Of a key
that an object repeats, the last value counts.  Strings may have any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundleflat.functions.paths import col_
from bundleflat.session import spread_bodies

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str((1 << 31) - 1)}
# What one VARIANT value can hold.  A larger body stops the job, as leaving it out would lose its rows.
VARIANT_BYTES = 128 << 20
BYTE_ORDER_MARK = "﻿"


def body_text(content: Column | str) -> Column:
    """The body bytes as a string (not validated); see :func:`is_utf8`."""
    return col_(content).cast("string")


def is_utf8(content: Column | str) -> Column:
    return F.is_valid_utf8(body_text(content))


def without_bom(text: Column) -> Column:
    """The text without one leading byte-order mark; only texts that start with one are
    copied (a regular expression would scan and copy every body)."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substring(text, 2, 1 << 30)).otherwise(text)


def is_blank(text: Column) -> Column:
    """Empty or only spaces, tabs, CR and LF."""
    return ~text.rlike("[^ \t\r\n]")


def nothing_after_first_value(text: Column) -> Column:
    """True when ``text`` holds one JSON value and nothing but white space after it, given that its
    first value parses.

    The next character after that value cannot be both ``]`` and ``}``, so one of two wrappings
    shows any trailing content.  No value is built, so this serves bodies of every size.
    """
    return (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & (
        F.size(F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}")))) == 1
    )


def json_value(text: Column | str) -> Column:
    """The first JSON value of ``text`` as a VARIANT, null where it is not standard JSON."""
    return F.from_json(text, "variant", STRICT_JSON)


def _body_and_hash(text: Column) -> tuple[Column, Column]:
    """``text`` read as the first element of an array that ends with its hash, and that hash."""
    mark = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))
    return F.from_json(wrapped, "array<variant>", STRICT_JSON), mark


def accept_repeated_keys(df: DataFrame) -> DataFrame:
    """``df``, with its session set to read objects that repeat a key, as standard JSON allows."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def single_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one standard JSON value amid white space."""
    return (json_value(text).isNotNull() | _too_large(text)) & nothing_after_first_value(text)


def _too_large(text: Column) -> Column:
    return F.octet_length(text) > VARIANT_BYTES


def _with_single_value(df: DataFrame, content: str, exact_ids: bool = False) -> tuple[DataFrame, list[str]]:
    """``df`` with ``_text``, ``_doc`` (the body as a VARIANT, null if unreadable or too large for one)
    and ``_large`` (readable, but too large) in place of ``content``; and its other columns."""
    keep = [c for c in df.columns if c != content]
    raw = body_text(content)
    text = without_bom(raw)
    step = spread_bodies(accept_repeated_keys(df)).select(
        *keep, F.when(F.is_valid_utf8(raw), with_quoted_ids(text) if exact_ids else text).alias("_text")
    )
    values, mark = _body_and_hash(F.col("_text"))
    step = step.select(*keep, "_text", mark.alias("_mark"), values.alias("_values"))
    single = (F.size("_values") == 2) & (F.try_variant_get(F.get("_values", F.lit(1)), "$", "string") == F.col("_mark"))
    large = F.when(_too_large(F.col("_text")), nothing_after_first_value(F.col("_text"))).otherwise(False)
    return step.select(*keep, "_text", F.when(single, F.get("_values", F.lit(0))).alias("_doc"), large.alias("_large")), keep


def with_parsed_body(df: DataFrame, content: str = "content", out: str = "doc", exact_ids: bool = False) -> DataFrame:
    """Replace the body column ``content`` with ``out``: the body as a VARIANT, or null when it
    is not readable (see the module notes).  The body is parsed once per row.

    With ``exact_ids`` numbers under a key ``id`` are read as text, so they keep every digit.

    A readable body that is too large for a VARIANT raises an error; :func:`with_entry_lists`
    reads such bodies too."""
    step, keep = _with_single_value(df, content, exact_ids)
    message = F.concat(F.lit("a body is too large to read: bytes "), F.octet_length("_text").cast("string"))
    return step.select(*keep, F.when(F.col("_large"), F.raise_error(message).cast("variant")).otherwise(F.col("_doc")).alias(out))


def with_entry_lists(df: DataFrame, content: str = "content", out: str = "entry_lists") -> DataFrame:
    """Replace the body column ``content`` with ``out``: for each bundle of the body the elements of
    its ``entry`` array, as ``array<array<variant>>``; null when the body is not readable.

    A bundle without such an array, or an element that is no bundle, gives a null list.  Bodies may
    have any size, as only single entries become values.  Numbers under a key ``id`` are read as
    text, so they keep every digit."""
    step, keep = _with_single_value(df, content, exact_ids=True)
    # A failure in a large body stops the job, as leaving it out would lose its rows.
    large = F.from_json("_text", "array<struct<entry:array<variant>>>", STRICT_JSON | {"mode": "FAILFAST"})
    lists = F.when(F.col("_large"), F.transform(large, lambda b: b["entry"])).otherwise(
        F.transform(bundle_array(F.col("_doc")), entry_array)
    )
    return step.select(*keep, lists.alias(out))


def with_quoted_ids(text: Column) -> Column:
    """``text`` with every number under a key ``id`` in quotes, so that it is read as it is written.

    A quote inside a JSON string has a backslash before it, so only keys can match.
    """
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    return F.regexp_replace(text, rf'(?<!\\)("id"\s*:\s*)({number})(?=\s*[,}}])', '$1"$2"')


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def bundle_array(doc: Column) -> Column:
    """The bundles of a parsed body: a top-level object is one bundle, a top-level array gives
    its elements.  Positions are kept; non-object elements are dropped by :func:`bundle_rows`."""
    return F.coalesce(F.try_variant_get(doc, "$", "array<variant>"), F.when(doc.isNotNull(), F.array(doc)))


def entry_array(bundle: Column) -> Column:
    """The bundle's ``entry`` array; null when missing, null or not an array."""
    return F.try_variant_get(bundle, "$.entry", "array<variant>")


def with_elements(df: DataFrame, keep: list[str], array: Column | str, index: str, element: str) -> DataFrame:
    """``keep`` and one row per element of ``array``: its 0-based ``index`` and the ``element``.  A null
    array gives no rows.

    For the inner form of ``posexplode`` Spark adds a filter on the array's size, which it moves
    below the projections that parse the body, so that each body would be parsed again.
    """
    return df.select(*keep, F.posexplode_outer(array).alias(index, element)).where(F.col(index).isNotNull())


def v_string(v: Column, path: str) -> Column:
    """A scalar leaf as text: strings as they are, numbers as their digits; objects and
    arrays give null."""
    leaf = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(leaf)
    return F.when(~(kind.startswith("OBJECT") | kind.startswith("ARRAY")), F.try_variant_get(leaf, "$", "string"))


def v_strict_string(v: Column, path: str) -> Column:
    """A leaf that is a JSON string, else null."""
    leaf = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(leaf) == "STRING", F.try_variant_get(leaf, "$", "string"))


def v_id(v: Column, path: str) -> Column:
    """An id: a JSON string as is, a JSON number as its digits, anything else null."""
    leaf = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(leaf)
    ok = (kind == "STRING") | kind.startswith("BIGINT") | kind.startswith("DECIMAL") | kind.isin(
        "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"
    )
    return F.when(ok, F.try_variant_get(leaf, "$", "string"))


def v_number(v: Column, path: str) -> Column:
    """A JSON number, or a string holding a plain decimal number, as a double."""
    leaf = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(leaf)
    as_text = F.try_variant_get(leaf, "$", "string")
    numeric = kind.startswith("BIGINT") | kind.startswith("DECIMAL") | kind.isin(
        "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"
    )
    decimal_text = (kind == "STRING") & as_text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(numeric | decimal_text, F.try_variant_get(leaf, "$", "double"))
