"""Extract URL components.

URLs in logs are often malformed or lack a scheme, so these functions use string splitting instead of a URL
parser. Matching is literal and case-sensitive, nothing is decoded, and ports and fragments are preserved.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    instr,
    lit,
    nullif,
    replace,
    split_part,
    substr,
    substring_index,
    when,
)

from spendloom.functions.common import ColumnOrName, as_column

# Schemes that are stripped, in this order, before a URL is split.
_APP_SCHEME = "android-app://"
_WEB_SCHEMES = ("http://", "https://")


def url_host(url: ColumnOrName) -> Column:
    """Extract the host: the text before the first ``/`` or ``?`` after stripping the scheme."""
    return _before(_before(_strip_schemes(url, _APP_SCHEME, *_WEB_SCHEMES), "/"), "?")


def url_path(url: ColumnOrName) -> Column:
    """Extract the path: the text between the first ``/`` after the scheme and the next ``?``.

    Without such a slash, returns an empty string if there is a query string, or the URL minus its scheme otherwise.
    """
    stripped_url = _strip_schemes(url, *_WEB_SCHEMES)
    after_slash = substr(stripped_url, instr(stripped_url, "/") + 1)
    return (
        when(stripped_url.contains("/"), _before(after_slash, "?"))
        .when(stripped_url.contains("?"), "")
        .otherwise(stripped_url)
    )


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the value after the first ``name=``, or null if absent or empty. Also matches names ending in ``name``."""
    value = _before(split_part(as_column(url), lit(f"{name}="), lit(2)), "&")
    return nullif(value, lit(""))


def _before(text: Column, separator: str) -> Column:
    return substring_index(text, separator, 1)


def _strip_schemes(url: ColumnOrName, *schemes: str) -> Column:
    text = as_column(url)
    for scheme in schemes:
        text = replace(text, lit(scheme))
    return text
