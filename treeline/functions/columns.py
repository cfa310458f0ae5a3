"""Column expressions for object ids, identities, paths and file contents.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The object id that stands for "no commit" in push events: 40 zeros.
ZERO_OID = "0" * 40

# File modes that appear in trees.
MODE_FILE = "100644"
MODE_EXECUTABLE = "100755"
MODE_SYMLINK = "120000"
MODE_SUBMODULE = "160000"

OID_PATTERN = r"\A[0-9a-f]{40}\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def is_oid(c: str | Column) -> Column:
    """True for exactly 40 lower-case hexadecimal characters."""
    return col(c).rlike(OID_PATTERN)


def author_identity(email: str | Column = "author_email", name: str | Column = "author_name") -> Column:
    """Canonical author: trimmed lower-cased email, else ``name:`` + trimmed lower-cased name."""
    e = F.lower(strip_ws(email))
    return F.when(e.isNull() | (e == ""), F.concat(F.lit("name:"), F.lower(strip_ws(name)))).otherwise(e)


def parent_count(c: str | Column = "parent_ids") -> Column:
    return F.size(col(c))


def first_parent(c: str | Column = "parent_ids") -> Column:
    return F.get(col(c), 0)


def path_extension(path: str | Column) -> Column:
    """Lower-cased text after the last '.' of the last path component.

    '' when the name has no '.' or only a leading one.
    """
    name = F.regexp_extract(col(path), r"([^/]*)$", 1)
    ext = F.regexp_extract(name, r"(?s)^.+\.([^.]*)$", 1)
    return F.lower(ext)


def top_directory(path: str | Column) -> Column:
    """Text before the first '/', or '/' for a path without one."""
    p = col(path)
    return F.when(F.instr(p, "/") > 0, F.substring_index(p, "/", 1)).otherwise(F.lit("/"))


def blob_object_id(content: str | Column) -> Column:
    """Content-addressed id of a text file: SHA-1 of 'blob <len>\\0' + UTF-8 bytes."""
    body = F.encode(col(content), "UTF-8")
    header = F.encode(F.concat(F.lit("blob "), F.octet_length(col(content)).cast("string"), F.lit("\u0000")), "UTF-8")
    return F.sha1(F.concat(header, body))


def content_lines(content: str | Column, strip_cr: bool = False) -> Column:
    """Lines of a text: split at newline, final empty piece dropped.

    With ``strip_cr`` one trailing carriage return is removed from each line.
    """
    parts = F.split(col(content), "\n", -1)
    trimmed = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    if strip_cr:
        trimmed = F.transform(trimmed, lambda x: F.regexp_replace(x, r"\r\z", ""))
    return trimmed
