"""URL helpers as built-in column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def website_host(url: Column) -> Column:
    """Lower-cased host of a website URL: no scheme, no leading 'www.', nothing from the first '/'."""
    h = F.lower(url)
    h = F.regexp_replace(h, r"^https?://", "")
    h = F.regexp_replace(h, r"^www\.", "")
    return F.regexp_replace(h, r"(?s)/.*$", "")
