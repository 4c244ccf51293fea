"""Text cleaning and name formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode White_Space plus the four ASCII
# information separators 0x1C-0x1F.
EDGE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove Unicode white space from both ends; NULL stays NULL, case is kept.

    Plain ``trim`` only removes spaces; trimming an explicit character set keeps tabs,
    no-break spaces and line breaks covered without running a regex per cell.
    """
    return F.btrim(_col(c), F.lit(EDGE_SPACE))


def blank_as_null(c: Column | str) -> Column:
    """Strip a cell and turn an empty result into NULL."""
    s = strip_text(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def pad_code(c: Column | str, width: int = 6) -> Column:
    """Zero-pad a code to ``width`` characters, or keep its first ``width`` characters.

    A leading sign stays in front of the zeros (``-12`` becomes ``-00012``), as
    string zero-filling does; ``lpad`` alone would give ``000-12``.
    """
    s = _col(c)
    signed = s.startswith("-") | s.startswith("+")
    short = F.length(s) < width
    return (
        F.when(signed & short, F.concat(F.substring(s, 1, 1), F.lpad(F.substring(s, 2, width), width - 1, "0")))
        .otherwise(F.lpad(s, width, "0"))
    )


def join_name_keep_space(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last`` where a NULL part counts as empty text, so the space stays."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def join_name_strict(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last``, NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def normalise_email(c: Column | str) -> Column:
    """Strip and lower-case an e-mail address; empty or NULL becomes NULL."""
    return F.lower(blank_as_null(c))


def normalise_phone(c: Column | str) -> Column:
    """Keep only the digits of a phone number and drop a leading 1 from 11 digits.

    An empty result becomes NULL so it links nothing.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    national = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(national == "", F.lit(None).cast("string")).otherwise(national)
