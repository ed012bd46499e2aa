"""Recognising page reads and searches in request URLs, and pulling values out of them.

All matching is literal and case-sensitive, as the site writes its URLs:

* a page read is a request to ``/Book/Read/...`` whose URL contains ``page`` anywhere
  after that prefix, so ``?pageSize=500`` alone qualifies;
* a search is a request whose URL starts with ``/Search/Results?Query=``; its term is the
  raw text after the last ``Query=`` up to the next ``&``, neither decoded nor case-folded.

Every helper returns a Column built from Spark's own functions, so it stays inside
whole-stage code generation and Parquet can still use the prefix for row-group skipping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAGE_READ_PREFIX = "/Book/Read/"
PAGE_READ_PATTERN = "/Book/Read/%page%"
SEARCH_PREFIX = "/Search/Results?Query="
BOOK_DETAILS_PREFIX = "/Book/Details/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_page_read(url: Column | str = "url") -> Column:
    """True for a page-read request.

    The redundant ``startswith`` is what reaches the Parquet scan as a pushed filter;
    a ``LIKE`` with two wildcards is not pushed down by itself.
    """
    u = _col(url)
    return u.startswith(PAGE_READ_PREFIX) & u.like(PAGE_READ_PATTERN)


def is_search(url: Column | str = "url") -> Column:
    """True for a search request (``Query`` must be the first query parameter)."""
    return _col(url).startswith(SEARCH_PREFIX)


def search_term(url: Column | str = "url") -> Column:
    """Raw search term: the text after the last ``Query=`` and before the next ``&``."""
    return F.substring_index(F.substring_index(_col(url), "Query=", -1), "&", 1)


def _int_or_null(raw: Column) -> Column:
    return F.when(raw.rlike(r"^[0-9]+$"), raw.try_cast("int"))


def page_number(url: Column | str = "url") -> Column:
    """Value of the ``page`` parameter of a reading URL, or NULL."""
    return _int_or_null(_param_text("page", url))


def page_size(url: Column | str = "url") -> Column:
    """Value of the ``pageSize`` parameter of a reading URL, or NULL."""
    return _int_or_null(_param_text("pageSize", url))


def _param_text(name: str, url: Column | str) -> Column:
    # The query string is what follows the first '?'; the first parameter named exactly
    # `name` is the leftmost match that starts the string or follows an '&' and is
    # followed by '=', '&' or the end (so 'page' does not match 'pageSize').
    u = _col(url)
    qs = F.when(F.instr(u, "?") > 0, F.substring(u, F.instr(u, "?") + 1, 1 << 30))
    return F.regexp_extract(qs, r"(?:^|&)" + name + r"(?:=([^&]*))?(?:&|$)", 1)


_NEXT = "%[89ab][0-9a-f]"  # a byte that continues a character in UTF-8
#: Escapes of bytes that stand in no valid UTF-8 character, and all that may come before them.
_NOT_UTF8 = (r"(?i)\G((?:[^%]++|%[0-7][0-9a-f]|%(?![0-9a-f]{2})|%(?:c[2-9a-f]|d[0-9a-f])" + _NEXT
             + "|%e0%[ab][0-9a-f]" + _NEXT + "|%ed%[89][0-9a-f]" + _NEXT + "|%e[1-9a-cef]" + _NEXT * 2
             + "|%f0%[9ab][0-9a-f]" + _NEXT * 2 + "|%f[1-3]" + _NEXT * 3 + "|%f4%8[0-9a-f]" + _NEXT * 2
             + ")*+)%([89a-f][0-9a-f])")


def _without_stray_bytes(text: Column) -> Column:
    """`text` with the escapes of bytes that are not UTF-8 escaped once more, so decoding leaves them."""
    return F.regexp_replace(text, _NOT_UTF8, "$1%25$2")


def url_decoded(text: Column | str) -> Column:
    """Decode ``+`` and ``%XX`` escapes as UTF-8; NULL when the escapes are malformed or not UTF-8."""
    return F.when(_without_stray_bytes(_col(text)) == _col(text), F.try_url_decode(_col(text)))


def lenient_url_decoded(text: Column | str) -> Column:
    """Decode ``+`` and ``%XX`` escapes as UTF-8, keeping malformed escapes as literal text.

    A ``%`` that is not followed by two hex digits, or that escapes a byte outside any UTF-8
    character, is first escaped as ``%25`` so that the decoder leaves it alone.
    """
    protected = F.regexp_replace(_without_stray_bytes(_col(text)), r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(protected), _col(text))


def normalised_term(term: Column | str) -> Column:
    """Search term folded so that case, spacing and URL encoding do not split it.

    ``+`` becomes a space, escapes are decoded, letters are lower-cased, runs of
    white space become one space and both ends are trimmed.
    """
    decoded = lenient_url_decoded(term)
    lowered = F.lower(decoded)
    collapsed = F.regexp_replace(lowered, r"(?U)\s+", " ")
    return F.trim(collapsed)
