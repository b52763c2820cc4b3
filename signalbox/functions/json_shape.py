"""Infer the paths and value types of JSON documents with an unknown schema."""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}


def json_shape(text: Column) -> Column:
    """Return an object's distinct ``[path, type]`` pairs as sorted JSON, or null for other input.

    Documents with the same shape yield the same string, so they can be counted before the pairs are
    exploded.
    """

    def infer_shapes(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_infer_shape, texts.to_pylist()), pa.string(), size=len(texts)
        )

    return F.arrow_udf(infer_shapes, "string")(text)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _infer_shape(text: str | None) -> str | None:
    try:
        document = json.loads(
            text or "", parse_int=float, parse_constant=_reject_constant
        )
    except (ValueError, RecursionError):
        return None
    if not isinstance(document, dict):
        return None
    nodes = [("$", document)]
    for path, value in nodes:
        if isinstance(value, dict):
            nodes += [(f"{path}.{name}", child) for name, child in value.items()]
        elif isinstance(value, list):
            nodes += [(f"{path}[]", child) for child in value]
    return json.dumps(
        sorted({(path, JSON_TYPE_NAMES.get(type(v), "null")) for path, v in nodes[1:]})
    )
