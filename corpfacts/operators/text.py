"""Text operators: ordered label lists, bullets, name/detail splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpfacts.functions.labels import trim_space

BULLET = "▷"


def join_labels(df: DataFrame, keys: Sequence[str], label: str,
                order: Sequence[str], sep: str = ", ",
                alias: str | None = None) -> DataFrame:
    """Join each group's labels with ``sep`` in the order of ``order`` columns.

    Repeats are kept; null labels are skipped.
    """
    entries = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order],
                                                    F.col(label).alias("_label"))))
    return (df.where(F.col(label).isNotNull()).groupBy(*keys)
            .agg(F.array_join(F.transform(entries, lambda e: e["_label"]), sep)
                 .alias(alias or label)))


def explode_bullets(df: DataFrame, body: str, marker: str = BULLET,
                    position: str = "position", bullet: str = "bullet") -> DataFrame:
    """One row per ``marker``-separated piece of ``body``.

    Pieces shorter than two characters (measured before trimming) are
    dropped; the others are trimmed of white space, NBSP included.
    ``position`` counts the kept pieces from 0.
    """
    pieces = F.filter(F.split(F.col(body), marker, -1), lambda p: F.length(p) >= 2)
    others = [c for c in df.columns if c != body]
    return (df.select(*others, F.posexplode(pieces).alias(position, "_piece"))
            .withColumn(bullet, trim_space(F.col("_piece")))
            .withColumn(position, F.col(position).cast("int"))
            .drop("_piece"))


def split_name_detail(df: DataFrame, text: str, name: str = "name",
                      detail: str = "detail", min_name: int = 2) -> DataFrame:
    """Split at the first ``:``, else the first ``(``; a closing ``)`` stays.

    Without either the detail is null.  Names shorter than ``min_name``
    characters are dropped.
    """
    t = F.col(text)
    colon, paren = F.locate(":", t), F.locate("(", t)
    cut = F.when(colon > 0, colon).when(paren > 0, paren)
    head = t.substr(F.lit(1), cut - 1)
    tail = t.substr(cut + 1, F.length(t))
    out = df.select(*df.columns,
                    F.when(cut.isNull(), trim_space(t)).otherwise(trim_space(head)).alias(name),
                    F.when(cut.isNotNull(), trim_space(tail)).alias(detail))
    return out.where(F.length(F.col(name)) >= min_name)
