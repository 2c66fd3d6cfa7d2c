"""Cut byte spans out of texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans; those that overlap or touch become one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


@F.arrow_udf(
    T.StructType()
    .add("kept", T.BinaryType())
    .add("removed", T.ArrayType(T.StructType().add("first", T.IntegerType()).add("last", T.IntegerType())))
)
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes of each text outside the given spans, and the merged spans."""
    kept, removed = [], []
    for text, found in zip(texts, spans, strict=True):
        text = text.as_py()
        cuts = merged([(s["first"], s["last"]) for s in found.as_py() or ()])
        edges = [0, *(edge for cut in cuts for edge in cut), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        removed.append([{"first": a, "last": b} for a, b in cuts])
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, _SPANS)], ["kept", "removed"])
