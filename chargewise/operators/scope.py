"""Which accounts run and which databases each running account measures.

All-databases mode runs every known account over the distinct names of its
catalog, minus a deny-list.  List mode runs only accounts that have a scope
list, over the listed names whether or not the catalog knows them.
"""

from __future__ import annotations

from datetime import date
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DB_KEY = ["account_key", "database_name"]
# Schema holding the catalog's own views; never sized.
SYSTEM_SCHEMA = "INFORMATION_SCHEMA"


def clean_deny_list(deny_list: Iterable[str | None] | None) -> list[str]:
    """Deny-list without null members (a null would make NOT IN reject every row)."""
    return sorted({name for name in (deny_list or []) if name is not None})


def running_accounts(accounts: DataFrame, scope_list: DataFrame, all_databases: bool) -> DataFrame:
    """``account_key`` of each account that runs under the chosen mode."""
    keys = accounts.select("account_key")
    if all_databases:
        return keys
    return keys.join(scope_list.select("account_key"), "account_key", "left_semi")


def select_scope(
    accounts: DataFrame,
    scope_list: DataFrame,
    database_catalog: DataFrame,
    all_databases: bool = True,
    deny_list: Iterable[str | None] | None = None,
) -> DataFrame:
    """One row per ``(account_key, database_name)`` to measure."""
    keys = accounts.select("account_key")
    if all_databases:
        names = database_catalog.select(*DB_KEY)
        deny = clean_deny_list(deny_list)
        if deny:
            names = names.where(~F.col("database_name").isin(*deny))
    else:
        names = scope_list.select(*DB_KEY)
    return names.join(keys, "account_key", "left_semi").distinct()


def accounts_with_snapshot(current_storage: DataFrame, as_of: date) -> DataFrame:
    """Accounts having at least one current storage row dated ``as_of``."""
    return current_storage.where(F.col("usage_date") == F.lit(as_of)).select("account_key").distinct()


def skipped_accounts(
    accounts: DataFrame, scope_list: DataFrame, current_storage: DataFrame, as_of: date, all_databases: bool = True
) -> DataFrame:
    """Running accounts with no storage snapshot on ``as_of``: they contribute nothing."""
    running = running_accounts(accounts, scope_list, all_databases)
    return (
        accounts.select("account_key", "account_id")
        .join(running, "account_key", "left_semi")
        .join(accounts_with_snapshot(current_storage, as_of), "account_key", "left_anti")
        .withColumn("reason", F.lit("no_snapshot"))
    )


def active_scope(scope: DataFrame, current_storage: DataFrame, as_of: date) -> DataFrame:
    """Scope rows of accounts that have a snapshot on ``as_of``."""
    return scope.join(accounts_with_snapshot(current_storage, as_of), "account_key", "left_semi")


def uncached(scope: DataFrame, ratio_cache: DataFrame) -> DataFrame:
    """Scope rows with no cache row at all for their key (whatever its ratio)."""
    return scope.join(ratio_cache.select(*DB_KEY), DB_KEY, "left_anti")


def listed_tables(table_catalog: DataFrame) -> DataFrame:
    """Catalog tables that are sized: every table, view or external table outside the system schema."""
    return table_catalog.where(F.col("table_schema") != F.lit(SYSTEM_SCHEMA)).withColumnRenamed(
        "table_catalog", "database_name"
    )


def scope_tables(scope: DataFrame, table_catalog: DataFrame) -> DataFrame:
    """Tables to size for each scope row; a table listed twice appears twice."""
    return listed_tables(table_catalog).join(scope.select(*DB_KEY), DB_KEY, "left_semi")


def unlisted_scope(scope: DataFrame, database_catalog: DataFrame) -> DataFrame:
    """Scope names the catalog does not know for their account: they cannot be listed."""
    return scope.join(database_catalog.select(*DB_KEY), DB_KEY, "left_anti")
