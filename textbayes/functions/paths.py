"""Column expressions over file paths.

A document's class label and split are carried by its path:
``<root>/<split>/<LABEL>/<file name>``, with the label percent-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Splits a document may belong to.
SPLITS = ("train", "test")


def path_segment(path: Column | str, from_end: int) -> Column:
    """The ``from_end``-th '/'-separated segment counted from the end (1 = file name)."""
    col = F.col(path) if isinstance(path, str) else path
    segment = F.substring_index(F.substring_index(col, "/", -from_end), "/", 1)
    # A path without so many segments is no longer than its last ones.
    return segment if from_end == 1 else F.when(F.substring_index(col, "/", 1 - from_end) != col, segment)


def decode_segment(segment: Column) -> Column:
    """Decode %XX escapes as UTF-8, keeping a literal '+' (plain URL decoding turns it into a space)."""
    escaped = F.replace(segment, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(escaped), segment)


def label_from_path(path: Column | str, level: int = 2) -> Column:
    """Class label taken from a path: the parent directory (level 2) or the file name (level 1)."""
    return decode_segment(path_segment(path, level))


def file_name(path: Column | str) -> Column:
    return path_segment(path, 1)


def split_of_path(path: Column | str) -> Column:
    """The split directory of a document path: its third segment from the end."""
    return path_segment(path, 3)


def is_helper_file(path: Column | str) -> Column:
    """Files whose names start with '_' or '.' are in-progress copies or checksums, not documents."""
    name = file_name(path)
    return name.startswith("_") | name.startswith(".")


def directory_of(path: Column | str) -> Column:
    """The path without its last segment (no trailing '/')."""
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(col, r"(?s)^(.*)/[^/]*\z", 1)


def doc_key(path: Column | str) -> Column:
    """'LABEL/name' from the last two segments, decoded, so that host forms of a URI compare equal."""
    return F.concat_ws(
        "/", decode_segment(path_segment(path, 2)), decode_segment(path_segment(path, 1))
    )


def run_of_result_path(path: Column | str) -> Column:
    """The run folder of a saved result file: everything before '/result/'."""
    col = F.col(path) if isinstance(path, str) else path
    return F.substring_index(col, "/result/", 1)


def result_output_of_path(path: Column | str) -> Column:
    """The result name of a saved file: the segment before the part file name."""
    return path_segment(path, 2)
