"""Monthly cross-sell job: summaries by store and associate, history tables and report files."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronkit.functions.numbers import any_of, rounded_quotient
from patronkit.operators.joins import narrowed
from patronkit.plans.cross_sell.cohorts import BankTables, new_households
from patronkit.plans.cross_sell.holdings import (
    FAMILIES,
    customer_holdings,
    household_holdings,
    product_matrix,
)
from patronkit.plans.cross_sell.settings import CrossSellSettings
from patronkit.runtime import run_in_parallel, materialize
from patronkit.sources.delimited import publish_tsv
from patronkit.sources.history import History

# Placeholder ID for accounts with no associate.
NO_ASSOCIATE = "NA"


def cohorts_and_matrix(
    tables: BankTables, settings: CrossSellSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the new households for all cohorts and their product matrix."""
    cohorts = materialize(new_households(tables, settings))
    filter_xref = partial(narrowed, tables.xref, cohorts)
    customer_products = customer_holdings(
        tables.accounts, filter_xref("customer_id"), settings
    )
    household_products = household_holdings(
        filter_xref("household_id"), tables.customers, settings
    )
    return cohorts, product_matrix(
        cohorts, customer_products, household_products, settings
    )


def _select_published_cohort(df: DataFrame, settings: CrossSellSettings) -> DataFrame:
    cohort = settings.published_cohort
    cohort_df = df.filter(F.col("cohort_month") == cohort.first_day)
    return cohort_df.withColumn("report_date", F.lit(cohort.snapshot_date))


def _associate_id_or_default() -> Column:
    return F.coalesce("associate_id", F.lit(NO_ASSOCIATE))


def _reporting_unit(kind: str, unit_id: Column) -> Column:
    return F.struct(F.lit(kind).alias("unit_kind"), unit_id.alias("unit_id"))


def cross_sell_summary(matrix: DataFrame, settings: CrossSellSettings) -> DataFrame:
    """Compute the published cohort's services per household by associate and configured store."""
    store = F.col("store")
    is_reported = store.isin(*settings.stores) | any_of(
        map(store.startswith, settings.store_prefixes)
    )
    units = F.array(
        _reporting_unit("associate", _associate_id_or_default()),
        _reporting_unit("store", F.when(is_reported, store)),
    )
    ratio = rounded_quotient(F.col("services"), F.col("households"), 2)
    return (
        _select_published_cohort(matrix, settings)
        .select("report_date", F.inline(units), "total_services")
        .filter(F.isnotnull("unit_id"))
        .groupBy("report_date", "unit_kind", "unit_id")
        .agg(
            F.count("*").alias("households"), F.sum("total_services").alias("services")
        )
        .withColumn("cross_sell", ratio.cast("decimal(9, 2)"))
    )


def product_penetration(matrix: DataFrame, settings: CrossSellSettings) -> DataFrame:
    """Count the published cohort's households holding each product, by associate."""
    return (
        _select_published_cohort(matrix, settings)
        .groupBy(_associate_id_or_default().alias("associate_id"), "report_date")
        .agg(
            F.count("*").alias("households"),
            *(F.sum(name).alias(name) for name in FAMILIES),
        )
    )


def run_monthly_report(
    tables: BankTables, settings: CrossSellSettings, output_dir: str
) -> DataFrame:
    """Compute one month's report, publish it under ``output_dir`` and return its summary."""
    cohorts, matrix = cohorts_and_matrix(tables, settings)
    return publish_report(cohorts, materialize(matrix), settings, output_dir)


def publish_report(
    cohorts: DataFrame, matrix: DataFrame, settings: CrossSellSettings, output_dir: str
) -> DataFrame:
    """Write a run's materialised cohorts and matrix with their summaries, and return the summary.

    Writes the published cohort's ``report_date`` partition to four tables in ``history/``, and two
    TSV reports to ``reports/<year>/<month>/``. Rerunning a month overwrites only those partitions
    and files.
    """
    spark = matrix.sparkSession
    cohort = settings.published_cohort
    summary = materialize(cross_sell_summary(matrix, settings))

    def select_summary(kind: str, id_column: str) -> DataFrame:
        unit_summary = summary.filter(F.col("unit_kind") == kind)
        return unit_summary.drop("unit_kind").withColumnRenamed("unit_id", id_column)

    def write_history(name: str, df: DataFrame) -> None:
        History(spark, f"{output_dir}/history/{name}", "report_date").write(
            df, cohort.snapshot_date
        )

    def write_report_file(name: str, df: DataFrame) -> None:
        report_dir = f"{output_dir}/reports/{cohort.folder_label}"
        publish_tsv(df.sortWithinPartitions(*df.columns), report_dir, name)

    associate_summary = select_summary("associate", "associate_id")
    write_tasks = [
        partial(
            write_history,
            "checking_accounts",
            _select_published_cohort(cohorts, settings),
        ),
        partial(write_history, "product_matrix", matrix),
        partial(write_history, "associate_cross_sell", associate_summary),
        partial(
            write_history,
            "associate_penetration",
            product_penetration(matrix, settings),
        ),
        partial(write_report_file, "associate_cross_sell", associate_summary),
        partial(
            write_report_file, "store_cross_sell", select_summary("store", "store")
        ),
    ]
    run_in_parallel(spark, lambda task: task(), write_tasks)
    return summary
