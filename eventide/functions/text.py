"""Text rules: the word tokenizer and the record text forms of the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line) -> Column:
    """Words of a line as the word-count job splits them.

    Trailing spaces (U+0020 only) are removed, then the line is split on every single
    space: leading and repeated spaces give empty tokens, a line of spaces only gives no
    token and an empty line gives one empty token. Tabs stay inside tokens; nothing is
    case-folded or normalised.
    """
    ln = _c(line)
    trimmed = F.rtrim(ln)
    spaces_only = (F.length(ln) > 0) & (F.length(trimmed) == 0)
    return F.when(spaces_only, F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))


def nullable_text(c) -> Column:
    """The text of a value, or the word ``null``."""
    return F.coalesce(_c(c), F.lit("null"))


def float_text(c) -> Column:
    """Shortest decimal text that reads back to the same float, with a fraction digit."""
    v = _c(c)
    return F.when(F.isnan(v), F.lit("NaN")).otherwise(v.cast("string"))


def iso_instant(ts) -> Column:
    """ISO-8601 UTC text with a trailing ``Z``; the fraction is left out when zero."""
    t = _c(ts)
    us = F.pmod(F.unix_micros(t), F.lit(1_000_000))
    frac = (F.when(us == 0, F.lit(""))
            .when(F.pmod(us, F.lit(1000)) == 0, F.concat(F.lit("."), F.lpad((us / 1000).cast("int").cast("string"), 3, "0")))
            .otherwise(F.concat(F.lit("."), F.lpad(us.cast("string"), 6, "0"))))
    return F.when(t.isNotNull(), F.concat(F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss"), frac, F.lit("Z")))
