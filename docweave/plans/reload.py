"""Loading saved chunk checkpoints into the index without re-chunking.

Every file is validated before anything is reset: a file that does not parse
wholly is set aside with its reason, records that do not fit the index schema
are set aside too, and for an id found more than once the latest record wins
(latest written_at, then path, then position).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.config import VECTOR_DIM
from docweave.sinks.index_table import IndexTable
from docweave.sources.checkpoints import conform, latest_per_id, loadable_records, parse_checkpoints, quarantine


@dataclass
class ReloadReport:
    records_read: int
    set_aside: int
    loaded: int


def winning_records(files: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """The records a reload loads: conformed records of fully parsable files,
    one per id."""
    return latest_per_id(conform(loadable_records(parse_checkpoints(files)), dim))


def reload_checkpoints(files: DataFrame, index: IndexTable, reset: bool = True,
                       dim: int = VECTOR_DIM) -> tuple[DataFrame, DataFrame, ReloadReport]:
    """Load checkpoint files into `index`, after a reset when asked.

    Returns the loaded table, the set-aside units with reasons, and counts.
    The parsed units are checkpointed once so validation and loading read the
    files a single time.
    """
    units = parse_checkpoints(files).checkpoint(eager=True)
    aside = quarantine(units, dim)
    winners = latest_per_id(conform(loadable_records(units), dim))
    if reset:
        index.reset()
    else:
        index.ensure()
    table = index.upsert(winners)
    counts = units.agg(F.count(F.when(F.col("ok"), 1)).alias("n")).first()
    report = ReloadReport(
        records_read=int(counts["n"]),
        set_aside=aside.count(),
        loaded=table.count(),
    )
    return table, aside, report
