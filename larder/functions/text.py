"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: ASCII controls, space, NEL, NBSP and the
# Unicode space separators.
WHITESPACE_CLASS = (
    "[\\t\\n\\u000B\\f\\r\\u001C-\\u001F \\u0085\\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def strip_whitespace(s: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included (``trim`` strips only ' ')."""
    return F.regexp_replace(s, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def clean_text(s: Column) -> Column:
    """NULL to '', drop ``<...>`` tags, drop ``javascript:`` in any ASCII case, strip white space.

    Each step is a single pass, so text rebuilt by a removal stays; this tidies free text, it is
    not an HTML sanitizer.
    """
    no_tags = F.regexp_replace(F.coalesce(s, F.lit("")), "<[^>]+>", "")
    no_script = F.regexp_replace(no_tags, "(?i)javascript:", "")
    return strip_whitespace(no_script)
