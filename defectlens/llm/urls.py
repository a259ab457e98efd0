"""Column expressions for parsing URLs. Components are empty if the URL is null or lacks ``://``."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_query(url: Column) -> Column:
    """Extract the query string, including the leading ``?`` and excluding the fragment."""
    return _extract_url_part(url, 3)


def url_sort_key(url: Column) -> Column:
    """Build the SURT-style sort key used by web archives, such as ``org,example)/page?a=1&b=2``.

    Host labels are reversed so that a site's pages sort together. The scheme, ``www.`` prefix,
    fragment, case and query parameter order are ignored.
    """
    labels = F.split(F.regexp_replace(url_host(url), r"^www\.", ""), r"\.")
    path = F.regexp_replace(F.lower(url_path(url)), "^/?", "/")
    parameters = F.regexp_extract_all(F.lower(url_query(url)), F.lit("[?&]([^&]+)"))
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat(
        F.array_join(F.reverse(labels), ","), F.lit(")"), F.concat_ws("?", path, query)
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
