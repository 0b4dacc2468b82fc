"""Dictionary literals of a scripting language, rewritten as JSON."""

from __future__ import annotations

import ast
import json
import math
import warnings

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _value(node: ast.expr):
    """The value of a literal made of strings, numbers, True, False, None, lists and dictionaries; anything else is an error.

    A number too large for a double is None, as JSON can't write infinity.
    """
    match node:
        case ast.Constant(value=float() as number):
            return number if math.isfinite(number) else None
        case ast.Constant(value=str() | bool() | int() | None):
            return node.value
        case ast.UnaryOp(op=ast.USub() | ast.UAdd(), operand=ast.Constant(value=int() | float() as number)) if not isinstance(number, bool):
            return None if not math.isfinite(number) else -number if isinstance(node.op, ast.USub) else number
        case ast.List():
            return [_value(item) for item in node.elts]
        case ast.Dict():
            return {_value(key): _value(value) for key, value in zip(node.keys, node.values)}
    raise ValueError("not a plain literal")


def dictionary_as_json(text: str | None) -> str | None:
    """A text that is one dictionary literal as JSON, null for any other text.

    Of repeated keys the last counts.  A literal with half a surrogate pair stands for no valid text and gives null.
    """
    text = (text or "").strip()
    if not (text.startswith("{") and text.endswith("}")):
        return None
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")  # an unknown escape stands for itself
            literal = ast.parse(text, mode="eval").body
        # The literal must reach to the last brace: what follows it could only be a comment.
        if not isinstance(literal, ast.Dict) or ast.get_source_segment(text, literal) != text:
            return None
        found = json.dumps(_value(literal), ensure_ascii=False)
        found.encode()
        return found
    except (SyntaxError, ValueError, TypeError, OverflowError, RecursionError, MemoryError):
        return None


@F.pandas_udf(T.StringType())
def literal_to_json(texts: pd.Series) -> pd.Series:
    """Column form of :func:`dictionary_as_json`."""
    return texts.map(dictionary_as_json).astype(object)
