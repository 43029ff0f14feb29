"""Points, segments and paths as well-known text (WKT), longitude first, with six decimal places."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def vertex_text(point: Column) -> Column:
    """Format a point struct as ``lng lat``. The decimal cast avoids output like ``-0`` or ``1E-4``."""
    lng, lat = (
        point[axis].cast("decimal(9,6)").cast("string") for axis in ("lng", "lat")
    )
    return F.concat(lng, F.lit(" "), lat)


def drop_consecutive_duplicates(vertices: Column) -> Column:
    """Remove consecutive duplicates from a string array."""
    shifted = F.concat(F.array(F.lit("")), vertices)
    return F.array_compact(
        F.zip_with(vertices, shifted, lambda curr, prev: F.when(curr != prev, curr))
    )


def path_vertices(points: Column) -> Column:
    """Sort an array of point structs by their fields and format each as a vertex string."""
    return F.transform(F.sort_array(points), vertex_text)


def point_wkt(vertex: Column) -> Column:
    return F.concat(F.lit("POINT("), vertex, F.lit(")"))


def path_wkt(vertices: Column) -> Column:
    """Build a LINESTRING, or a POINT for a single vertex. Assumes no consecutive duplicates."""
    prefix = F.when(F.size(vertices) == 1, "POINT(").otherwise("LINESTRING(")
    return F.concat(prefix, F.array_join(vertices, ", "), F.lit(")"))


def segment_wkt(start: Column, end: Column) -> Column:
    """Build a LINESTRING from two vertex strings, or a POINT if they are equal."""
    line = F.concat(F.lit("LINESTRING("), start, F.lit(", "), end, F.lit(")"))
    return F.when(start == end, point_wkt(start)).otherwise(line)
