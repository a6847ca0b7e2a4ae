"""Output shaping by a key map: which fields to publish, in which order, under which names.

A key map is an ordered list of ``(field, new_name)`` pairs. Fields absent from the table are
skipped. ``position`` is published as the pair ``Latitude``, ``Longitude`` in its place, whatever
new name it was given. A field is renamed only when its new name is not empty. The whole map is
one ``select``, so renames that swap two names do not cascade.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION = "position"


def parse_key_map(keys: str, new_keys: str) -> list[tuple[str, str]]:
    """Pair a comma-separated field list with a comma-separated list of new names.

    Both lists must have the same number of elements; an empty new name keeps the field's name.
    """
    old = keys.split(",")
    new = new_keys.split(",")
    if len(old) != len(new):
        raise ValueError("the field list and the new-name list must have the same number of elements")
    return list(zip(old, new))


def apply_key_map(df: DataFrame, key_map: list[tuple[str, str]]) -> DataFrame:
    """The listed fields of ``df`` in key-map order, position split, non-empty renames applied.

    ``position`` is either an array column ``[latitude, longitude]`` or, when the table keeps the
    two coordinates apart, its ``Latitude`` and ``Longitude`` columns.
    """
    present = set(df.columns)
    out: list[F.Column] = []
    for key, new in key_map:
        if key == POSITION:
            if POSITION in present:
                out += [F.col(POSITION)[0].alias("Latitude"), F.col(POSITION)[1].alias("Longitude")]
            elif {"Latitude", "Longitude"} <= present:
                out += [F.col("Latitude"), F.col("Longitude")]
            continue
        if key in present:
            out.append(F.col(f"`{key}`").alias(new if new else key))
    return df.select(*out)


def union_outputs(frames: list[DataFrame]) -> DataFrame:
    """Concatenate outputs of several runs under one set of columns (missing ones are null)."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
