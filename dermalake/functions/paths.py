"""Object-key expressions: base names, image ids, extensions and destinations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions (lower case) that the cleaning job treats as images.
IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png", ".bmp")
# Extensions a folder-per-class image loader accepts (lower case).
LOADER_EXTENSIONS = (".png", ".jpg", ".jpeg", ".bmp", ".ppm", ".tif", ".tiff")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path) -> Column:
    """Text after the last '/'; empty for a folder marker ending in '/'."""
    return F.substring_index(_col(path), "/", -1)


def file_id(path) -> Column:
    """Base name up to (not including) its first '.'; 'a/I4.v2.jpg' gives 'I4'."""
    return F.substring_index(base_name(path), ".", 1)


def has_extension(name, extensions=IMAGE_EXTENSIONS) -> Column:
    """True when ``name`` ends, ignoring case, in one of ``extensions``."""
    lowered = F.lower(_col(name))
    cond = F.lit(False)
    for ext in extensions:
        cond = cond | lowered.endswith(ext)
    return cond


def first_segment(rel_path) -> Column:
    """Text before the first '/' (the whole path when it has none)."""
    return F.substring_index(_col(rel_path), "/", 1)


def destination_path(label, name, prefix: str = "cleaned/img") -> Column:
    """``<prefix>/<integer label>/<name>``; null when the label is null."""
    return F.concat(F.lit(prefix + "/"), _col(label).cast("int").cast("string"), F.lit("/"), _col(name))


def decoded_path(uri: Column) -> Column:
    """A scanned file's path as its store names it: ``_metadata.file_path`` is percent-encoded."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
