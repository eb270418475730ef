"""Self-joins that pair VMs reporting in the same time bucket.

A group is one time bucket and one VM id prefix. The output grows quadratically with group size regardless of
the query plan; use a longer prefix to get fewer pairs, or use :func:`compute_peer_load`, which compares a VM
with all its peers without enumerating pairs. The plans keep the work proportional to the output size and
evenly distributed across tasks:

- A skewed group uses a tiled join, with a block count that scales with its size; see ``tiles``.
- A skewed VM, one with too many readings in a bucket, is never joined with itself. Its readings are salted
  into slices, and each slice is joined only with the other VMs.
- The remaining readings of a batch are paired in runs that compress well, with parallelism that scales with
  the number of pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.clock import floor_time, format_interval
from loadloom.operators import tiles
from loadloom.operators.cleaning import filter_identified, filter_valid_readings
from loadloom.operators.skew import lookup_side, prepare_for_skew_join, top_k_per_group

BUCKET_SECONDS = 10
ROWS_PER_BLOCK = 1024
MEMBER_COLUMNS = ["vm_id", "cpu"]

_GROUP_KEYS = ["window_start", "prefix"]


def _member_columns(bucket: int, prefix_length: int) -> list[Column]:
    """Return a reading's group keys (``window_start``, ``prefix``) and value columns (``vm_id``, ``cpu``)."""
    window_start = floor_time("event_time", bucket)
    cpu = F.coalesce("avg_cpu", F.lit(0.0))
    return [
        window_start.alias("window_start"),
        _vm_id_prefix(prefix_length),
        F.col("vm_id"),
        cpu.alias("cpu"),
    ]


def pair_readings(
    readings: DataFrame,
    bucket: int = BUCKET_SECONDS,
    prefix_length: int = 1,
    row_id: str = "reading_id",
    lane_rows: int = ROWS_PER_BLOCK,
    is_new: Column | None = None,
    mirrored: bool = False,
) -> DataFrame:
    """Return all pairs of readings from different VMs with the same bucket and id prefix, smaller id first.

    Null CPU values become 0. A ``prefix_length`` of 0 pairs all VMs. If ``is_new`` is given, only pairs with at
    least one new reading are returned. With ``mirrored``, each pair is also returned with its larger id first.
    """
    metadata_columns = F.col(row_id).alias("row_id"), (
        F.lit(True) if is_new is None else is_new
    ).alias("is_new")
    members, skewed_vms = (
        filter_identified(readings).select(
            *_member_columns(bucket, prefix_length), *metadata_columns
        ),
        None,
    )
    if skewed_groups := _find_skewed_keys(
        members, _GROUP_KEYS, F.count("*"), lane_rows, "lanes"
    ):
        members = members.join(skewed_groups, _GROUP_KEYS, "left")
        if skewed_vms := _find_skewed_keys(
            members.dropna(subset="lanes"),
            [*_GROUP_KEYS, "vm_id"],
            F.count("*"),
            lane_rows,
            "slices",
        ):
            members = members.join(skewed_vms, [*_GROUP_KEYS, "vm_id"], "left")

    def join_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        if skewed_vms is None:
            return _join_within_groups(left, right, MEMBER_COLUMNS)
        unskewed_sides = (
            side.filter(F.col("slices").isNull()) for side in (left, right)
        )
        return _join_within_groups(*unskewed_sides, MEMBER_COLUMNS).unionByName(
            _join_skewed_vms(left, right, skewed_vms)
        )

    if is_new is None:
        return _self_join_readings(members, skewed_vms, mirrored)
    new_members = members.filter("is_new")
    existing_members = members.filter("NOT is_new")
    pairs = join_pairs(new_members, members).unionByName(
        join_pairs(existing_members, new_members)
    )
    return add_reversed_pairs(pairs) if mirrored else pairs


def pair_all_readings(
    readings: DataFrame, bucket: int = BUCKET_SECONDS, lane_rows: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Pair each reading with all other VMs' readings in its bucket, in both directions and ignoring id prefixes."""
    return pair_readings(
        readings, bucket, prefix_length=0, lane_rows=lane_rows, mirrored=True
    )


def add_reversed_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair as both (a, b) and (b, a). Supports batch and streaming DataFrames."""
    return tiles.swap_sides(
        pairs.withColumn("mirror", F.explode(F.lit([False, True]))),
        F.col("mirror"),
        MEMBER_COLUMNS,
    )


def compute_bucket_means(
    readings: DataFrame, bucket: int = BUCKET_SECONDS
) -> DataFrame:
    """Compute mean ``cpu`` per VM and bucket, treating null as 0. Supports batch input and watermarked streams."""
    return (
        filter_identified(readings)
        .groupBy(F.window("event_time", format_interval(bucket)), "vm_id")
        .agg(F.avg(F.coalesce("avg_cpu", F.lit(0.0))).alias("cpu"))
        .select(F.col("window.start").alias("window_start"), "vm_id", "cpu")
    )


def self_join_bucket_means(
    means: DataFrame, prefix_length: int = 1, lane_rows: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Self-join :func:`compute_bucket_means` output into one row per bucket and VM pair, the pair table's key."""
    members = means.select("*", _vm_id_prefix(prefix_length))
    members = _with_block_counts(members, members, lane_rows)
    return _join_within_groups(members, members, MEMBER_COLUMNS)


def pair_machines(
    readings: DataFrame,
    bucket: int = BUCKET_SECONDS,
    prefix_length: int = 1,
    lane_rows: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Build the pair table from batch readings: one row per bucket and VM pair, with each VM's mean CPU."""
    means = _aggregate_per_vm(
        readings, F.avg("cpu").alias("cpu"), bucket, prefix_length, lane_rows
    )
    return _join_within_groups(means, means, MEMBER_COLUMNS)


def repeated_pair_keys(
    readings: DataFrame,
    bucket: int = BUCKET_SECONDS,
    prefix_length: int = 1,
    lane_rows: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Find the duplicate keys :func:`pair_readings` would produce, using counts instead of generating the pairs."""
    counts = _aggregate_per_vm(
        readings, F.count("*").alias("readings"), bucket, prefix_length, lane_rows
    )
    multi_reading = counts.filter(F.col("readings") > 1)
    single_reading = counts.filter(F.col("readings") == 1)
    columns = ["vm_id", "readings"]
    duplicate_keys = _join_within_groups(multi_reading, counts, columns).unionByName(
        _join_within_groups(single_reading, multi_reading, columns)
    )
    return duplicate_keys.withColumn(
        "pair_count", F.col("readings_a") * F.col("readings_b")
    )


def estimate_pair_counts(
    readings: DataFrame,
    bucket: int = BUCKET_SECONDS,
    prefix_lengths: Sequence[int] = (0, 1, 2),
) -> DataFrame:
    """Estimate join cost from counts alone: the number of pairs and largest group size for each prefix length.

    Pair counts are doubles because they can overflow a 64-bit integer for a large fleet.
    """
    vm_count = F.col("machines")
    reading_count = F.col("readings")
    return (
        filter_identified(readings)
        .groupBy(floor_time("event_time", bucket).alias("window_start"), "vm_id")
        .agg(F.count("*").cast("double").alias("readings"))
        .withColumn("prefix_length", F.explode(F.lit(list(prefix_lengths))))
        .groupBy("prefix_length", "window_start", F.left("vm_id", "prefix_length"))
        .agg(
            F.count("*").alias("machines"),
            ((F.sum(reading_count) ** 2 - F.sum(reading_count**2)) / 2).alias(
                "reading_pairs"
            ),
        )
        .groupBy("prefix_length")
        .agg(
            F.count("*").alias("group_count"),
            F.max(vm_count).alias("largest_group"),
            F.sum(vm_count / 2 * (vm_count - 1)).alias("machine_pairs"),
            F.sum("reading_pairs").alias("reading_pairs"),
        )
    )


def compute_peer_load(readings: DataFrame, bucket: int = BUCKET_SECONDS) -> DataFrame:
    """Compute each VM's mean CPU per bucket, with the count, mean and peak of all other VMs in that bucket.

    These leave-one-out statistics need only each bucket's totals and its top two VMs.
    """
    vm_means = (
        filter_valid_readings(readings)
        .groupBy(floor_time("event_time", bucket).alias("window_start"), "vm_id")
        .agg(F.avg("avg_cpu").alias("own_cpu"))
    )
    totals = vm_means.groupBy("window_start").agg(
        (F.count("*") - 1).alias("peer_count"), F.sum("own_cpu").alias("total")
    )
    top_two = (
        top_k_per_group(vm_means, ["window_start"], [F.desc("own_cpu")], 2, "place")
        .groupBy("window_start")
        .agg(F.max("own_cpu").alias("highest"), F.min("own_cpu").alias("second"))
    )
    has_peers = F.col("peer_count") > 0
    # Avoid floating-point equality: the last bit of a mean can differ between evaluations.
    is_highest = F.col("own_cpu") > (F.col("highest") + F.col("second")) / 2
    peer_sum = F.greatest(F.col("total") - F.col("own_cpu"), F.lit(0.0))
    return vm_means.join(
        prepare_for_skew_join(totals.join(top_two, "window_start")), "window_start"
    ).select(
        *vm_means.columns,
        "peer_count",
        F.when(has_peers, peer_sum / F.col("peer_count")).alias("peer_cpu"),
        F.when(
            has_peers, F.when(is_highest, F.col("second")).otherwise(F.col("highest"))
        ).alias("peer_peak"),
    )


def _vm_id_prefix(length: int) -> Column:
    return F.substring("vm_id", 1, length).alias("prefix")


def _find_skewed_keys(
    df: DataFrame, keys: Sequence[str], size: Column, limit: int, split_count_col: str
) -> DataFrame | None:
    """Return a lookup of the keys whose ``size`` exceeds ``limit`` and their split counts, or None if there are none."""
    return lookup_side(
        df.groupBy(*keys)
        .agg(F.ceil(size / limit).alias(split_count_col))
        .filter(F.col(split_count_col) > 1)
    )


def _with_block_counts(
    members: DataFrame, source_df: DataFrame, lane_rows: int
) -> DataFrame:
    """Add the block count ``lanes`` to per-VM rows if any group in ``source_df`` has too many VMs for one block."""
    skewed_groups = _find_skewed_keys(
        source_df,
        _GROUP_KEYS,
        F.approx_count_distinct("vm_id", rsd=0.3),
        lane_rows,
        "lanes",
    )
    return (
        members
        if skewed_groups is None
        else members.join(skewed_groups, _GROUP_KEYS, "left")
    )


def _aggregate_per_vm(
    readings: DataFrame,
    agg_expr: Column,
    bucket: int,
    prefix_length: int,
    lane_rows: int,
) -> DataFrame:
    members = filter_identified(readings).select(
        *_member_columns(bucket, prefix_length)
    )
    return _with_block_counts(
        members.groupBy(*_GROUP_KEYS, "vm_id").agg(agg_expr), members, lane_rows
    )


def _self_join_readings(
    members: DataFrame, skewed_vms: DataFrame | None, mirrored: bool
) -> DataFrame:
    """Pair all readings in each group. Reversed pairs get their own runs, as interleaving would hurt compression."""
    unskewed = (
        members if skewed_vms is None else members.filter(F.col("slices").isNull())
    )
    num_blocks = (
        F.coalesce("lanes", F.lit(1)) if "lanes" in members.columns else F.lit(1)
    )
    id_a, id_b = F.col("vm_id_a"), F.col("vm_id_b")
    pairs = (
        tiles.self_join_in_runs(unskewed, _GROUP_KEYS, MEMBER_COLUMNS, num_blocks)
        .filter(id_a != id_b if mirrored else id_a < id_b)
        .drop("prefix")
    )
    if skewed_vms is None:
        return pairs
    skewed_pairs = _join_skewed_vms(members, members, skewed_vms)
    return pairs.unionByName(
        add_reversed_pairs(skewed_pairs) if mirrored else skewed_pairs
    )


def _join_within_groups(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each left row to the right rows in its group that sort after it, by block and then by id."""
    if "lanes" not in left.columns:
        sides = tiles.as_join_side(left, _GROUP_KEYS, columns, "a"), tiles.as_join_side(
            right, _GROUP_KEYS, columns, "b"
        )
        pairs = tiles.repartition_and_join(*sides, _GROUP_KEYS).filter(
            F.col("vm_id_a") < F.col("vm_id_b")
        )
        return pairs.select(
            "window_start", *(f"{name}_{side}" for name in columns for side in "ab")
        )
    num_blocks = F.coalesce("lanes", F.lit(1))
    pairs = tiles.repartition_and_join(
        *tiles.build_tiled_join_sides(
            left,
            right,
            _GROUP_KEYS,
            columns,
            tiles.assign_block(num_blocks),
            num_blocks,
        )
    )
    return tiles.order_pair_by_id(pairs.filter(tiles.is_canonical_pair()), columns)


def _join_skewed_vms(
    left: DataFrame, right: DataFrame, skewed_vms: DataFrame
) -> DataFrame:
    """Salt each skewed VM's left readings and join them to the right readings of unskewed or larger-id skewed VMs."""
    salted_keys = [*_GROUP_KEYS, "slice"]
    salted_left = left.dropna(subset="slices").withColumn(
        "slice", F.pmod(F.xxhash64("row_id"), "slices")
    )
    flagged_right = right.withColumn("is_ordinary", F.col("slices").isNull())
    replicated_right = (
        tiles.as_join_side(
            flagged_right, [*_GROUP_KEYS, "is_ordinary"], MEMBER_COLUMNS, "b"
        )
        .join(skewed_vms.withColumnRenamed("vm_id", "vm_id_a"), _GROUP_KEYS)
        .filter(F.col("is_ordinary") | (F.col("vm_id_a") < F.col("vm_id_b")))
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    )
    pairs = tiles.repartition_and_join(
        tiles.as_join_side(salted_left, salted_keys, MEMBER_COLUMNS, "a"),
        replicated_right,
        [*salted_keys, "vm_id_a"],
    )
    return tiles.order_pair_by_id(pairs, MEMBER_COLUMNS)
