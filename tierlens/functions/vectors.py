"""Feature-vector expressions: z-scores and distances, unrolled per element.

Vectors have a small fixed width (the measures), so distances are written
as explicit sums that Catalyst compiles into the generated code; no Python
runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierlens.functions.numeric import col_of


def element(v: str | Column, i: int) -> Column:
    return col_of(v).getItem(i)


def _double(x: float) -> str:
    """A double literal in SQL text that parses back to exactly ``x``."""
    return f"{float(x)!r}D"


def _distance_text(name: str, centre: Sequence[float]) -> str:
    """SQL text of the squared Euclidean distance from array column ``name`` to a fixed point."""
    terms = [f"(`{name}`[{i}] - {_double(c)}) * (`{name}`[{i}] - {_double(c)})" for i, c in enumerate(centre)]
    return "(" + " + ".join(terms) + ")"


def squared_distance_to(v: str | Column, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance from an array column to a fixed point.

    For a named column the expression is passed as one SQL text, which
    keeps building it cheap when there are many centres.
    """
    if isinstance(v, str):
        return F.expr(_distance_text(v, centre))
    terms = [(element(v, i) - F.lit(float(c))) * (element(v, i) - F.lit(float(c))) for i, c in enumerate(centre)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def squared_distance(a: str | Column, b: str | Column, width: int) -> Column:
    """Squared Euclidean distance between two array columns of known width."""
    out = None
    for i in range(width):
        d = element(a, i) - element(b, i)
        out = d * d if out is None else out + d * d
    return out


def nearest_centre(v: str | Column, centres: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """Struct (squared_distance, Cluster_ID) of the nearest centre; ties go to the first listed centre.

    Distances form a plain array of doubles; the first position holding the
    minimum names the centre, so equal distances go to the earlier (lower)
    Cluster_ID when centres are listed in ID order.
    """
    if isinstance(v, str):
        dist = "array(" + ", ".join(_distance_text(v, c) for _, c in centres) + ")"
        ids = "array(" + ", ".join(str(int(cid)) for cid, _ in centres) + ")"
        return F.expr(
            f"named_struct('squared_distance', array_min({dist}), "
            f"'Cluster_ID', element_at({ids}, CAST(array_position({dist}, array_min({dist})) AS INT)))"
        )
    ids = F.array(*[F.lit(int(cid)) for cid, _ in centres])
    dist = F.array(*[squared_distance_to(v, c) for _, c in centres])
    best = F.array_min(dist)
    return F.struct(best.alias("squared_distance"), F.element_at(ids, F.array_position(dist, best).cast("int")).alias("Cluster_ID"))


def array_of(cols: Sequence[str | Column]) -> Column:
    return F.array(*[col_of(c).cast("double") for c in cols])
