"""Names carry the keys: database and warehouse names, account keys, cache keys.

A customer database is named ``<prefix...>_<ACCOUNT_TYPE>_<CUSTOMER>``; its
warehouses insert a class token before the customer:
``<prefix...>_<ACCOUNT_TYPE>_SPM_<CUSTOMER>`` and ``..._INT_<CUSTOMER>``.
An account key is ``<Type>-<Region>[-more]`` and names the legacy cache file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Warehouse classes billed to a database, in report order.
WAREHOUSE_CLASSES = ("SPM", "INT")
# Prefix of a legacy ratio file name.
RATIO_FILE_PREFIX = "dbratiofile"


def _col(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def name_tokens(name) -> Column:
    """The name split on every ``_``; empty tokens are kept."""
    return F.split(_col(name), "_", -1)


def customer_of(name) -> Column:
    """Last ``_`` token; the whole name when it has none."""
    return F.element_at(name_tokens(name), -1)


def account_type_of(name) -> Column:
    """Token before the last; null when the name is a single token."""
    return F.try_element_at(name_tokens(name), F.lit(-2))


def warehouse_name_for(name, cls: str) -> Column:
    """Insert the class token before the last token: ``A_B_C`` -> ``A_B_SPM_C``."""
    return F.array_join(F.array_insert(name_tokens(name), -2, F.lit(cls)), "_")


def warehouse_class(warehouse_name) -> Column:
    """``SPM`` or ``INT`` when such a token occurs before the last token, else ``OTHER``."""
    tokens = name_tokens(warehouse_name)
    head = F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0)))
    return (
        F.when(F.array_contains(head, "SPM"), F.lit("SPM"))
        .when(F.array_contains(head, "INT"), F.lit("INT"))
        .otherwise(F.lit("OTHER"))
    )


def database_of_warehouse(warehouse_name) -> Column:
    """Inverse of :func:`warehouse_name_for`: drop the token before the last.

    Only meaningful when that token is a billed class; callers filter on it.
    """
    tokens = name_tokens(warehouse_name)
    n = F.size(tokens)
    head = F.slice(tokens, 1, F.greatest(n - 2, F.lit(0)))
    return F.array_join(F.concat(head, F.slice(tokens, -1, 1)), "_")


def billed_class_of_warehouse(warehouse_name) -> Column:
    """The token before the last when it is a billed class (``SPM``/``INT``), else null."""
    token = F.try_element_at(name_tokens(warehouse_name), F.lit(-2))
    return F.when(token.isin(*WAREHOUSE_CLASSES), token)


def _capitalised(part: Column) -> Column:
    return F.concat(F.upper(F.substring(part, 1, 1)), F.lower(F.substring(part, F.lit(2), F.length(part))))


def account_environment(account_key) -> Column:
    """First ``-`` part of an account key, first letter upper case, rest lower."""
    part = F.split(_col(account_key), "-", -1)
    return _capitalised(F.element_at(part, 1))


def account_region(account_key) -> Column:
    """Second ``-`` part, capitalised like the environment; null if absent."""
    part = F.try_element_at(F.split(_col(account_key), "-", -1), F.lit(2))
    return F.when(part.isNotNull(), _capitalised(part))


def cache_prefix(account_key) -> Column:
    """``<Environment>_<Region>``: the prefix of legacy cache keys and files (null without a region)."""
    return F.concat(account_environment(account_key), F.lit("_"), account_region(account_key))


def ratio_file_name(account_key) -> Column:
    return F.concat(F.lit(RATIO_FILE_PREFIX), cache_prefix(account_key))


def cache_key(account_key, database_name) -> Column:
    """Legacy cache key ``<Environment>_<Region>_<database_name>``."""
    return F.concat(cache_prefix(account_key), F.lit("_"), _col(database_name))


def name_after_two_tokens(key) -> Column:
    """A legacy cache key with its first two ``_`` tokens removed."""
    tokens = F.split(_col(key), "_", -1)
    return F.array_join(F.slice(tokens, 3, F.greatest(F.size(tokens) - 2, F.lit(0))), "_")
