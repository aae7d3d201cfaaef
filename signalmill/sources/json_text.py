"""Strict reading of JSON texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_json_value(text: str) -> Column:
    """Whether the SQL expression ``text`` is one complete JSON value and nothing else.

    Spark's parser stops after the first value and ignores what follows. Inside an array whose
    last element is the text's own MD5, which the text cannot hold, a text with anything beside
    its value either breaks the JSON or moves that element.
    """
    marked = f"""try_variant_get(try_parse_json(concat('[', {text}, ',"', md5({text}), '"]')), '$', 'array<variant>')"""
    # Bound to a name, so that the text is parsed for it once.
    alone = f"exists(array({marked}), m -> size(m) = 2 AND try_variant_get(element_at(m, 2), '$', 'string') = md5({text}))"
    return F.coalesce(F.expr(alone), F.lit(False))
