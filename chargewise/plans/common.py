"""Shared wiring of the jobs: inputs, parameters and the run's state folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chargewise.operators.cost import database_cost
from chargewise.operators.metering import warehouse_credits
from chargewise.operators.storage import current_storage, period_storage, snapshot_storage
from chargewise.settings import ReportParams, resolve_params
from chargewise.sources.tables import Tables


def inputs(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def params_for(
    tables: Tables,
    as_of: date | None = None,
    start: date | None = None,
    end: date | None = None,
    all_databases: bool = True,
    deny_list=None,
    **prices,
) -> ReportParams:
    """Parameters of a run; ``prices`` may hold ``credit_price`` and ``storage_price``."""
    return resolve_params(tables, as_of, start, end, all_databases, deny_list, **prices)


def monthly_cost(tables: Tables, params: ReportParams, accounts: DataFrame | None = None) -> DataFrame:
    """Priced rows of databases with a snapshot on ``as_of`` and storage in the period."""
    credits = warehouse_credits(tables.warehouse_metering, params.start, params.end)
    return priced_databases(tables, params, credits, accounts)


def priced_databases(
    tables: Tables, params: ReportParams, credits: DataFrame, accounts: DataFrame | None = None
) -> DataFrame:
    """The same rows from warehouse credits that are at hand."""
    cur = current_storage(tables.storage_history)
    return database_cost(
        snapshot_storage(cur, params.as_of, params.unit_bytes),
        period_storage(cur, params.start, params.end, params.unit_bytes),
        tables.accounts if accounts is None else accounts,
        credits,
        params.credit_price,
        params.storage_price,
    )
