"""Load the marketing system's relationship workbooks into the cross-reference history."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.functions.dates import serial_to_date
from patronkit.functions.numbers import whole_number
from patronkit.locations import Location
from patronkit.operators.joins import salted_join
from patronkit.plans.warehouse.segments import is_latest_snapshot
from patronkit.runtime import materialize, spread, store
from patronkit.sources.drop_folder import DropFolder
from patronkit.sources.history import History
from patronkit.sources.tables import SCHEMAS
from patronkit.sources.workbooks import parse_workbooks

log = logging.getLogger(__name__)

WORKBOOK_SUFFIX = ".xlsx"
# Every sheet starts with three title rows; only the first sheet has a header row after them.
TITLE_ROWS = 3
# Names and types of columns A to L in every sheet.
WORKBOOK_COLUMNS = {
    "account_key": "number",
    "account_number": "number",
    "open_date": "date",
    "product_code": "text",
    "product_desc": "text",
    "open_code": "text",
    "customer_number": "number",
    "customer_key": "number",
    "household_id": "number",
    "relationship": "text",
    "primary_code": "text",
    "snapshot_date": "date",
}

LINK_SCHEMA = f"file_path string, sheet_no int, row_no int, {SCHEMAS['account_xref']}, load_no int"
FILE_LOG_SCHEMA = """
    file_path string, data_rows bigint, error string, file_size bigint, history_rows bigint,
    unmatched_rows bigint, run_no int, batch_no bigint, load_no int
"""

_CONVERSIONS = {
    "number": whole_number,
    "date": serial_to_date,
    "text": lambda cell: cell,
}


@dataclass(frozen=True)
class XrefHistory:
    """Loaded cross-reference links and a log of the files processed by each load.

    The file log is written last and acts as the commit record. Links from an interrupted load are
    never read, and the next load overwrites them.
    """

    folder: str
    links: History
    file_log: History

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "XrefHistory":
        """Open the history stored in ``folder``. A new history is empty."""
        return cls(
            folder,
            links=History(spark, f"{folder}/links", "load_no", LINK_SCHEMA),
            file_log=History(spark, f"{folder}/file_log", "load_no", FILE_LOG_SCHEMA),
        )

    def read(self) -> DataFrame:
        """Return the links from all committed loads."""
        return self.links.read(self.file_log.runs()).drop("load_no")

    def loaded_files(self) -> DataFrame:
        """Return the ``file_path`` of every workbook successfully read by a committed load."""
        return self.file_log.read().filter(F.isnull("error")).select("file_path")

    def file_outcomes(self) -> DataFrame:
        """Return the run number, status and row counts from each file's latest log entry."""
        status = (
            F.when(F.isnull("error"), "loaded").otherwise("unreadable").alias("status")
        )
        entry = F.struct("run_no", status, "history_rows", "unmatched_rows")
        latest_entry = F.max_by(entry, "load_no").alias("last")
        return (
            self.file_log.read()
            .groupBy("file_path")
            .agg(latest_entry)
            .select("file_path", "last.*")
        )


def _is_data_row() -> Column:
    header_rows = F.when(F.col("sheet_no") == 1, 1).otherwise(0)
    return F.col("row_no") > TITLE_ROWS + header_rows


def cast_link_columns(rows: DataFrame) -> DataFrame:
    """Map the cells of each data row to typed columns by position. Invalid cells become null."""
    typed_columns = [
        _CONVERSIONS[cell_type](F.col("cells")[position]).alias(name)
        for position, (name, cell_type) in enumerate(WORKBOOK_COLUMNS.items())
    ]
    return rows.filter(_is_data_row()).select(
        "file_path", "sheet_no", "row_no", *typed_columns
    )


def enrich_links(
    links: DataFrame, customers: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Add ``customer_id`` and ``household_number`` from the latest customer extract, if matched."""
    customer_extract = (
        customers.select("customer_number", "customer_id", F.inline("households"))
        .filter(is_latest_snapshot(snapshots))
        .drop("snapshot_date")
    )
    return salted_join(links, customer_extract, ["customer_number"], "left")


def load_workbooks(
    files: DataFrame, customers: DataFrame, snapshots: DataFrame, history: XrefHistory
) -> None:
    """Append the workbooks in ``files`` that have not been loaded yet.

    ``files`` has the columns ``file_path`` (relative to the drop folder) and ``file_bytes``.
    Subfolders are skipped. An unreadable workbook adds no rows and is retried on the next load,
    since its upload may have been incomplete.
    """
    path = F.col("file_path")
    workbooks = files.filter(path.endswith(WORKBOOK_SUFFIX) & ~path.contains("/"))
    new_paths = store(
        workbooks.select(path).join(history.loaded_files(), "file_path", "left_anti")
    )
    if new_paths.isEmpty():
        log.info("no new workbooks")
        return

    pending = spread(workbooks).join(new_paths, "file_path", "left_semi")
    _append_batch(
        parse_workbooks(pending, len(WORKBOOK_COLUMNS)), customers, snapshots, history
    )


def ingest_drop_folder(
    folder: str, customers: DataFrame, snapshots: DataFrame, history: XrefHistory
) -> None:
    """Discover new workbooks in ``folder``, append them and record each in the file log.

    Subfolders and files loaded by an earlier run are skipped. An unreadable file is retried only
    after its size changes, for example when a partial upload completes. An interrupted run resumes
    on the next call with the same run number. Each history must track a single drop folder.
    """
    spark = customers.sparkSession
    drop_folder = DropFolder(spark, folder, f"*{WORKBOOK_SUFFIX}")
    history_dir = Location(spark, history.folder)
    run_no = len(list(history_dir.find("runs/*.json"))) + 1

    def process_batch(files: DataFrame, batch_no: int) -> None:
        if history.file_log.read().filter(F.col("batch_no") == batch_no).isEmpty():
            rows = parse_workbooks(files, len(WORKBOOK_COLUMNS))
            # The same files may already have been loaded from a table by load_workbooks.
            new_rows = rows.join(history.loaded_files(), "file_path", "left_anti")
            _append_batch(new_rows, customers, snapshots, history, run_no, batch_no)

    drop_folder.take_new(f"{history.folder}/discovery", process_batch)

    unreadable = (
        history.file_outcomes()
        .filter(F.col("status") == "unreadable")
        .toLocalIterator()
    )
    for files in drop_folder.strays(
        history.file_log.read(), (file.file_path for file in unreadable)
    ):
        _append_batch(
            parse_workbooks(files, len(WORKBOOK_COLUMNS)),
            customers,
            snapshots,
            history,
            run_no,
        )
    history_dir.write_json_once(f"runs/{run_no}.json", {"folder": folder})


def _append_batch(
    rows: DataFrame,
    customers: DataFrame,
    snapshots: DataFrame,
    history: XrefHistory,
    run_no: int | None = None,
    batch_no: int | None = None,
) -> None:
    """Write the links for a batch of workbook rows, then commit the load by writing its file log."""
    rows = materialize(rows)
    load_no = max(map(int, history.file_log.runs()), default=0) + 1
    history.links.write(
        enrich_links(cast_link_columns(rows), customers, snapshots), load_no
    )

    is_unmatched = F.isnull("customer_id").alias("is_unmatched")
    written_links = history.links.read([load_no]).select("file_path", is_unmatched)
    file_stats = (
        rows.unionByName(written_links, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            F.count_if(_is_data_row()).alias("data_rows"),
            F.max("error").alias("error"),
            F.max("file_size").alias("file_size"),
            F.count("is_unmatched").alias("history_rows"),
            F.count_if("is_unmatched").alias("unmatched_rows"),
        )
    )
    audit_columns = {
        "run_no": F.lit(run_no).cast("int"),
        "batch_no": F.lit(batch_no).cast("bigint"),
    }
    history.file_log.write(file_stats.withColumns(audit_columns), load_no)

    log.info(
        "load %d finished; its files are listed in %s", load_no, history.file_log.path
    )
    for file in (
        history.file_log.read([load_no]).filter(F.isnotnull("error")).toLocalIterator()
    ):
        log.warning("unreadable workbook %s (%s)", file.file_path, file.error)
