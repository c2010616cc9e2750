"""Reading list and dict literals whose texts stand in single or double quotes.

The catalog export holds nested values as such text, ``[{'id': 18, 'name':
'Drama'}]`` for example.  The text is cut into tokens, each token is rewritten
as JSON, and the whole is parsed by Spark's JSON reader.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted text with backslash escapes, a word or number, one structural character, or white space.
_TOKEN = (
    r"(?s)'[^'\\]*+(?:\\.[^'\\]*+)*+'"
    r'|"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    r"|[A-Za-z0-9+.-]++|[\[\]{},:]|\s++"
)
_WORDS = {"None": "null", "True": "true", "False": "false"}


def _json_string(token: Column) -> Column:
    """A quoted token as a JSON string."""
    text = F.substring(token, F.lit(2), F.char_length(token) - 2)
    # Escaped backslashes go first, so that each backslash left begins an escape of its own.
    text = F.replace(text, F.lit("\\\\"), F.lit("\\u005c"))
    for escaped, plain in (("\\'", "'"), ('\\"', '"'), ('"', '\\"'), ("\\x", "\\u00"), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return F.concat(F.lit('"'), text, F.lit('"'))


def literal_json(text: Column) -> Column:
    """The literal as JSON text; null if characters stand outside its tokens."""
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))

    def as_json(token: Column) -> Column:
        out = F.when(token.startswith("'") | token.startswith('"'), _json_string(token))
        for word, value in _WORDS.items():
            out = out.when(token == word, F.lit(value))
        return out.otherwise(token)

    whole = F.char_length(F.array_join(tokens, "")) == F.char_length(text)
    return F.when(whole, F.array_join(F.transform(tokens, as_json), ""))


def read_literal(text: Column, kind: str) -> Column:
    """The literal as a value of the SQL type ``kind``, a struct or an array of structs.

    Fields are found by name: a missing one is null, others are left out, and
    so is a value that does not convert.  Text that is not a literal of that
    shape gives null, as do control characters other than tabs and line breaks.
    """
    # Inside an object, nothing can follow the literal unnoticed.
    value = F.try_parse_json(F.concat(F.lit('{"v":'), literal_json(text), F.lit("}")))
    if kind.lower().startswith("array"):
        items = F.try_variant_get(value, "$.v", "array<variant>")
        fits = F.forall(items, lambda item: item.isNull() | F.is_variant_null(item) | _is_object(item))
    else:
        fits = _is_object(F.try_variant_get(value, "$.v", "variant"))
    return F.when(fits, F.try_variant_get(value, "$.v", kind))


def _is_object(value: Column) -> Column:
    return F.schema_of_variant(value).startswith("OBJECT")
