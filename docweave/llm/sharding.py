"""Sharding by consistent hashing with bounded loads.

Every shard owns many points on a ring of cells, and a row belongs to the shard
of the next point clockwise. A shard takes no more rows than its equal share;
rows beyond it continue clockwise to the next points whose shards have room.
Most rows stay with their own shard, and the row counts of any two shards
differ by one at most.

The walk is solved on counts per cell, a table of fixed size: in an order that
starts where the surplus is lowest, the n-th row that overflows takes the n-th
free place. Rows are then ranked inside their cell and looked up, so no task
handles a shard, or the ring, row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.stored import store

CELLS = 1 << 16
POINTS = 64  # virtual nodes per shard


def _cell_of_point(shard: str, point: str) -> Column:
    """Where a shard's point lies. It depends on nothing else, so a further shard moves none of the others' points."""
    return F.pmod(F.xxhash64(F.lit("point"), F.col(shard).cast("long"), F.col(point).cast("long")), F.lit(CELLS))


def _ring(rows_per_cell: DataFrame, shards: int) -> DataFrame:
    """(cell, n, shard) for every cell: its rows and the shard of the next point clockwise."""
    spark = rows_per_cell.sparkSession
    points = spark.range(shards * POINTS).select((F.col("id") % shards).alias("owner"), F.floor(F.col("id") / shards).alias("point")).select(
        _cell_of_point("owner", "point").alias("cell"), "owner")
    owners = points.groupBy("cell").agg(F.min("owner").alias("owner"))
    backwards = Window.orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everywhere = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        spark.range(CELLS).withColumnRenamed("id", "cell").join(owners, "cell", "left").join(rows_per_cell, "cell", "left")
        .select("cell", F.coalesce("n", F.lit(0)).alias("n"),
                F.coalesce(F.last("owner", True).over(backwards), F.first("owner", True).over(everywhere)).alias("shard"))
    )


def _places(ring: DataFrame, shards: int) -> DataFrame:
    """(cell, low, high, shard, slot): rows ranked low to high - 1 in a cell go to `shard` from `slot` on."""
    spark = ring.sparkSession
    by_shard = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    even, extra = divmod(ring.agg(F.sum("n")).first()[0], shards)
    share = spark.range(shards).select(F.col("id").alias("shard"), (F.lit(even) + (F.col("id") < extra).cast("long")).alias("share"))
    kept = ring.join(F.broadcast(share), "shard").withColumn("before", F.coalesce(F.sum("n").over(by_shard), F.lit(0))).withColumn(
        "stay", F.greatest(F.lit(0), F.least("n", F.col("share") - F.col("before"))))
    kept = store(kept, "ring")

    # Free places of a shard are spread evenly over its points; rows that overflow and free places meet in ring order.
    room = share.join(kept.groupBy("shard").agg(F.sum("stay").alias("filled")), "shard", "left").select(
        "shard", F.coalesce("filled", F.lit(0)).alias("filled"), (F.col("share") - F.coalesce("filled", F.lit(0))).alias("free"))
    free = (
        room.where("free > 0").withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(POINTS - 1)))).select(
            _cell_of_point("shard", "point").alias("cell"),
            F.lit(1).alias("kind"), "shard", "point", "filled",
            (F.floor(F.col("free") / POINTS) + (F.col("point") < F.col("free") % POINTS).cast("long")).alias("units"))
        .where("units > 0")
        .withColumn("slot", F.col("filled") + F.sum("units").over(Window.partitionBy("shard").orderBy("point")) - F.col("units"))
    )
    none = F.lit(None).cast("long")
    events = kept.where("stay < n").select(
        "cell", F.lit(0).alias("kind"), none.alias("shard"), F.lit(0).alias("point"), "stay", none.alias("slot"), (F.col("n") - F.col("stay")).alias("units")
    ).union(free.select("cell", "kind", "shard", "point", none.alias("stay"), "slot", "units"))
    along = Window.orderBy("cell", "kind", "shard", "point")
    balance = F.sum(F.when(F.col("kind") == 0, F.col("units")).otherwise(-F.col("units")))
    events = events.withColumn("place", F.row_number().over(along)).withColumn("balance", balance.over(along))
    everything = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    events = events.withColumn("start", F.min_by("place", F.struct("balance", -F.col("place"))).over(everything))
    turned = Window.partitionBy("kind").orderBy(F.col("place") <= F.col("start"), "place")
    events = events.withColumn("unit", F.sum("units").over(turned) - F.col("units"))

    # Overlay both sequences of units: between two bounds, one cell's rows go to one shard.
    def latest(value, kind: int):
        return F.last(F.when(F.col("kind") == kind, value), True).over(Window.orderBy("unit", "kind"))

    cuts = events.select(
        "unit", "kind",
        latest(F.struct("cell", "stay", F.col("unit").alias("first")), 0).alias("rows"),
        latest(F.struct("shard", "slot", F.col("unit").alias("first")), 1).alias("room"),
        F.coalesce(F.lead("unit").over(Window.orderBy("unit", "kind")), F.col("unit") + F.col("units")).alias("until")).where("unit < until")
    moved = cuts.select(
        F.col("rows.cell").alias("cell"), (F.col("rows.stay") + F.col("unit") - F.col("rows.first")).alias("low"),
        (F.col("rows.stay") + F.col("until") - F.col("rows.first")).alias("high"), F.col("room.shard").alias("shard"),
        (F.col("room.slot") + F.col("unit") - F.col("room.first")).alias("slot"))
    return kept.where("stay > 0").select("cell", F.lit(0).cast("long").alias("low"), F.col("stay").alias("high"), "shard", F.col("before").alias("slot")).union(moved)


def assign_shards(rows: DataFrame, key: str, shards: int = 8) -> DataFrame:
    """Add `shard` (0 to `shards` - 1) and `slot`, a gapless number from 0 within the shard, to every row.

    Row counts of two shards differ by one at most, even where there are fewer
    rows than shards. Rows with the same key, null included, share a place on
    the ring and lie side by side. Columns named shard or slot are replaced.
    An empty table gives an empty table.
    """
    placed = rows.drop("shard", "slot").withColumn("_cell", F.pmod(F.xxhash64(F.lit("row"), key), F.lit(CELLS)))
    counts = placed.groupBy(F.col("_cell").alias("cell")).agg(F.count("*").alias("n"))
    places = store(_places(_ring(counts, shards), shards), "places").select(
        F.col("cell").alias("_cell"), F.col("low").alias("_low"), F.col("high").alias("_high"), F.col("shard").alias("_shard"), F.col("slot").alias("_slot"))
    ranked = placed.withColumn("_rank", F.row_number().over(Window.partitionBy("_cell").orderBy(F.xxhash64(key), key)) - 1)
    found = ranked.join(F.broadcast(places), "_cell").where("_rank >= _low AND _rank < _high")
    return found.withColumn("shard", F.col("_shard").cast("int")).withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_low")).drop(
        "_cell", "_rank", "_low", "_high", "_shard", "_slot")
