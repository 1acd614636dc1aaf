"""Parsing JSON text into typed structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json_struct(text, schema) -> Column:
    """``from_json`` with the parse mode stated.

    With no options Spark's optimizer rewrites each ``field`` access of a parsed struct
    into its own parse with a one-field schema, so a payload read for ten fields is
    parsed ten times.  Stating the (default) mode keeps one parse per row; repeated
    references are then shared.
    """
    return F.from_json(text, schema, {"mode": "PERMISSIVE"})


# Stands after a text, to show that the text ended where its JSON value did.
_AFTER = "c1e6f0a4-after-7d0b5a92"
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_end(text: Column, after: str, item: str) -> Column:
    """The text and the JSON value ``after``, parsed as one array of ``item``.

    The parser stops at the end of a value, so what follows a text's value would go unread on its own.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(f",{after}]")), f"array<{item}>", _STRICT)


def _ends(items: Column, last: Column) -> Column:
    return F.coalesce((F.size(items) == 2) & (last == _AFTER), F.lit(False))


def is_json(text) -> Column:
    """Whether a text is one valid JSON value; false for NULL.  Repeated keys are valid."""
    text = F.col(text) if isinstance(text, str) else text
    return F.transform(F.array(_with_end(text, f'"{_AFTER}"', "string")), lambda items: _ends(items, F.get(items, F.lit(1))))[0]


def envelope_head(text) -> Column:
    """``struct(valid, code, description, not_ok)`` of a JSON body; ``not_ok`` marks valid JSON
    whose code is not ``'00'``."""
    return envelope_heads(text)[0]


def envelope_heads(text) -> Column:
    """The :func:`envelope_head` of a body as a one-item array, from a single parse.

    The parse builds the two fields and reads past everything else; only a body that is no JSON object
    is looked at again.  Exploded, it is read once however many later filters and columns use it; a
    filter on a plain column would be pushed below the projection with the parse copied into it.
    """
    text = F.col(text) if isinstance(text, str) else text

    def read(items: Column) -> Column:
        whole = _ends(items, F.get(items, F.lit(1))["code"])
        return F.struct((whole | is_json(text)).alias("valid"), F.when(whole, items[0]["code"]).alias("code"),
                        F.when(whole, items[0]["description"]).alias("description"))

    def judge(head: Column) -> Column:
        return F.struct(head["valid"].alias("valid"), head["code"].alias("code"), head["description"].alias("description"),
                        (head["valid"] & ~head["code"].eqNullSafe("00")).alias("not_ok"))

    heads = F.array(_with_end(text, f'{{"code":"{_AFTER}"}}', "struct<code string, description string>"))
    return F.transform(F.transform(heads, read), judge)


def whole_values(text, fields: str) -> Column:
    """Some ``fields`` of a JSON object as a one-item array; the item is NULL unless the text is one valid JSON object."""
    text = F.col(text) if isinstance(text, str) else text
    items = F.array(_with_end(text, f'{{"_end":"{_AFTER}"}}', f"struct<{fields}, _end: string>"))
    return F.transform(items, lambda i: F.when(_ends(i, F.get(i, F.lit(1))["_end"]), i[0]))


def good_envelopes(text, schema) -> Column:
    """A JSON body parsed into ``schema`` as a one-item array; the item is NULL unless the body is valid and its code ``'00'``.

    One parse tells both; only a body that is not read whole that way is looked at again.
    """
    text = F.col(text) if isinstance(text, str) else text

    def read(items: Column) -> Column:
        whole = _ends(items, F.get(items, F.lit(1))["code"])
        return (F.when(whole, F.when(items[0]["code"] == "00", items[0]))
                 .when(envelope_head(text)["code"] == "00", parse_json_struct(text, schema)))

    return F.transform(F.array(_with_end(text, f'{{"code":"{_AFTER}"}}', schema.simpleString())), read)
