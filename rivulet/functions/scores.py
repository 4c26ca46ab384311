"""Packed ``genre:score`` lists: the table function that explodes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.records import integer_text


def explode_scores(df: DataFrame, packed: str, keep: list[str], sep: str = "_") -> DataFrame:
    """One row per valid piece of ``packed`` (pieces joined by ``sep``), joined to the
    row's ``keep`` columns: ``pos`` (piece index from 0), ``genre``, ``score``.

    A piece is valid when it has exactly one ``:`` and an integer after it; empty
    pieces are skipped and repeated genres stay separate rows. Built from
    ``posexplode`` and column expressions, so it runs in generated code.
    """
    pieces = df.select(*keep, F.posexplode(F.split(F.col(packed), sep, -1)).alias("pos", "_piece"))
    parts = F.split(F.col("_piece"), ":", -1)
    score = integer_text(F.get(parts, 1), "int")
    valid = (F.col("_piece") != "") & (F.size(parts) == 2) & score.isNotNull()
    return pieces.where(valid).select(
        *keep, F.col("pos").cast("int").alias("pos"), F.get(parts, 0).alias("genre"), score.alias("score")
    )
