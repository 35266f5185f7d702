"""Route geometry from uploaded route text files.

A file holds a title, a variables line, a zone line and then one vertex per
line (distance, latitude, longitude). Uploads are dirty: CRLF or LF endings,
blank and comment lines, ``nan`` values, tab separation, scientific notation
and trailing blanks. Parsing is a per-row array pipeline over the whole file
text (split, clean, keep vertex lines, number them), so no line of one file is
shuffled and files of any count parse in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.operators.latest import latest_by

# A plain or scientific decimal number.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _is_finite_number(text: Column) -> Column:
    value = text.try_cast("double")
    return text.rlike(DECIMAL) & value.isNotNull() & (F.abs(value) < F.lit(float("inf")))


def newest_files(files: DataFrame) -> DataFrame:
    """Per route, the upload with the greatest uploaded_at, then file_id."""
    return latest_by(files, ["route_id"], ["uploaded_at", "file_id"], columns=["file_id", "content"])


def vertex_lines(content: Column) -> Column:
    """Array of the vertex lines' fields (three texts each), in file order."""
    lines = F.split(content, "\n")
    fields = F.transform(
        lines,
        lambda line: F.split(
            F.regexp_replace(F.regexp_replace(line, "\r$", ""), r"^[ \t]+|[ \t]+$", ""),
            r"[ \t]+",
        ),
    )
    return F.filter(
        fields, lambda f: (F.size(f) == 3) & F.forall(f, _is_finite_number)
    )


def parse_route_files(files: DataFrame) -> DataFrame:
    """Vertices of each route's newest upload: (route_id, seq, distance_km,
    latitude, longitude, file_id); repeated lines keep their own seq."""
    newest = newest_files(files)
    exploded = newest.select(
        "route_id", "file_id", F.posexplode(vertex_lines(F.col("content"))).alias("seq", "_f")
    )
    return exploded.select(
        "route_id",
        F.col("seq").cast("long").alias("seq"),
        F.col("_f")[0].cast("double").alias("distance_km"),
        F.col("_f")[1].cast("double").alias("latitude"),
        F.col("_f")[2].cast("double").alias("longitude"),
        "file_id",
    )
