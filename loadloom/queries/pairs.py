"""Self-joins that pair VMs reporting in the same time bucket, and analyses of the stored pairs."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.operators import neighbours, pairs
from loadloom.queries import sql_parts as sql
from loadloom.sources.dataset import Dataset

_BUCKETS = sql.sliding_windows_sql(sql.READINGS, 10, 10)
_BOTH_HIGH = "cpu_a >= 80 AND cpu_b >= 80 AND NOT isnan(cpu_a + cpu_b)"


def pair_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join readings on 10-second bucket and VM ID prefix.

    Each pair compares two VMs' load at the same time. Joining on the prefix limits the number of pairs.
    """
    return pairs.pair_readings(Dataset(spark, data_dir).readings)


PAIR_JOIN_SQL = f"FROM {sql.self_join_sql(_BUCKETS)}"


def pair_join_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to all other VMs' readings in the same 10-second bucket.

    The output is exhaustive and grows quadratically with fleet size; estimate the cost with ``pair_volume`` first.
    """
    return pairs.pair_all_readings(Dataset(spark, data_dir).readings)


PAIR_JOIN_ALL_SQL = f"FROM {sql.self_join_sql(_BUCKETS, 'a.vm_id <> b.vm_id')}"


def pair_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed pair table: one row per 10-second bucket and VM pair, with each VM's mean CPU.

    Averaging before the join prevents duplicate keys when a VM reports more than once in a bucket.
    """
    return pairs.pair_machines(Dataset(spark, data_dir).readings)


PAIR_TABLE_SQL = f"FROM {sql.vm_pairs_sql(_BUCKETS)}"


def check_pair_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys among reading pairs that would violate the pair table's primary key.

    Shows which keys would conflict, and how often, if pairs were stored without averaging.
    """
    return pairs.repeated_pair_keys(Dataset(spark, data_dir).readings)


CHECK_PAIR_KEYS_SQL = f"""
    SELECT make_timestamp(a.w) AS window_start, a.vm_id AS vm_id_a, b.vm_id AS vm_id_b,
           count(DISTINCT a.reading_id) AS readings_a, count(DISTINCT b.reading_id) AS readings_b,
           count(*) AS pair_count
    FROM {_BUCKETS} a JOIN {_BUCKETS} b ON a.w = b.w AND a.vm_id < b.vm_id AND left(a.vm_id, 1) = left(b.vm_id, 1)
    GROUP BY ALL HAVING pair_count > 1"""


def pair_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the self-join's output size for VM ID prefix lengths of 0, 1 and 2.

    Run this before the join to choose a prefix length that the cluster can handle.
    """
    return pairs.estimate_pair_counts(Dataset(spark, data_dir).readings)


PAIR_VOLUME_SQL = f"""
    WITH members AS (
        SELECT n::INT AS prefix_length, w, left(vm_id, n) AS prefix, vm_id, count(*) AS readings
        FROM {_BUCKETS}, range(3) lengths(n) GROUP BY ALL),
    sized AS (
        SELECT a.prefix_length, count(DISTINCT a.vm_id) AS machines, count(*) FILTER (a.vm_id < b.vm_id) AS pairs,
               sum(CASE WHEN a.vm_id < b.vm_id THEN a.readings * b.readings ELSE 0 END) AS products
        FROM members a JOIN members b USING (prefix_length, w, prefix) GROUP BY a.prefix_length, a.w, a.prefix)
    SELECT prefix_length, count(*) AS group_count, max(machines) AS largest_group,
           sum(pairs)::DOUBLE AS machine_pairs, sum(products)::DOUBLE AS reading_pairs
    FROM sized GROUP BY prefix_length"""


def peer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each VM's CPU with that of all other VMs in the same 10-second bucket.

    High CPU on a single VM indicates an isolated problem; high CPU across its peers indicates a shared one.
    """
    return pairs.compute_peer_load(Dataset(spark, data_dir).readings)


PEER_LOAD_SQL = f"""
    WITH own AS (SELECT w, vm_id, avg(avg_cpu) AS cpu FROM {sql.sliding_windows_sql(sql.VALID_READINGS, 10, 10)} GROUP BY ALL)
    SELECT make_timestamp(a.w) AS window_start, a.vm_id, a.cpu AS own_cpu, count(b.cpu) AS peer_count,
           avg(b.cpu) AS peer_cpu, max(b.cpu) AS peer_peak
    FROM own a LEFT JOIN own b ON a.w = b.w AND a.vm_id <> b.vm_id GROUP BY ALL"""


def pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of CPU usage for each stored VM pair.

    A coefficient near 1 suggests a shared workload; one near -1 suggests CPU contention.
    """
    return neighbours.pair_correlation(Dataset(spark, data_dir).pairs)


PAIR_CORRELATION_SQL = """
    SELECT vm_id_a, vm_id_b, count(*) AS bucket_count, avg(cpu_a) AS mean_a, avg(cpu_b) AS mean_b,
           CASE WHEN count(DISTINCT cpu_a) > 1 AND count(DISTINCT cpu_b) > 1 THEN corr(cpu_a, cpu_b) END AS correlation
    FROM past_pairs WHERE cpu_a BETWEEN 0 AND 100 AND cpu_b BETWEEN 0 AND 100 AND NOT isnan(cpu_a + cpu_b)
    GROUP BY ALL HAVING bucket_count >= 3"""


def noisy_neighbour_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find VM pairs that repeatedly have high CPU at the same time.

    One shared peak may be coincidence. Several, especially consecutive ones, make the VMs candidates for separation.
    """
    return neighbours.find_noisy_pairs(Dataset(spark, data_dir).pairs)


NOISY_NEIGHBOUR_PAIRS_SQL = f"""
    WITH hot AS (
        SELECT *, window_start - lag(window_start) OVER (PARTITION BY vm_id_a, vm_id_b ORDER BY window_start) AS step
        FROM {sql.STORED_PAIRS} WHERE {_BOTH_HIGH}),
    numbered AS (
        SELECT *, count(*) FILTER (step > INTERVAL 10 SECONDS)
                  OVER (PARTITION BY vm_id_a, vm_id_b ORDER BY window_start) AS run
        FROM hot),
    sized AS (SELECT *, count(*) OVER (PARTITION BY vm_id_a, vm_id_b, run) AS run_length FROM numbered)
    SELECT vm_id_a, vm_id_b, shared_buckets, count(*) AS hot_buckets, min(window_start) AS first_hot,
           max(window_start) AS last_hot, max(run_length) AS longest_run
    FROM sized
    JOIN (SELECT vm_id_a, vm_id_b, count(*) AS shared_buckets FROM past_pairs GROUP BY ALL) USING (vm_id_a, vm_id_b)
    GROUP BY ALL HAVING hot_buckets >= 3"""


def noisy_neighbour_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group VMs into the connected components of the noisy-neighbour graph.

    Migrating a single VM only shifts the contention, so each group should be rebalanced as a whole.
    """
    return neighbours.find_noisy_groups(Dataset(spark, data_dir).pairs)


NOISY_NEIGHBOUR_GROUPS_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT least(vm_id_a, vm_id_b) AS a, greatest(vm_id_a, vm_id_b) AS b
        FROM past_pairs WHERE {_BOTH_HIGH} AND vm_id_a <> vm_id_b GROUP BY a, b HAVING count(*) >= 3),
    arcs AS (SELECT a, b FROM links UNION ALL SELECT b, a FROM links),
    reached(vm_id, other) AS (SELECT a, a FROM arcs UNION SELECT vm_id, b FROM reached JOIN arcs ON other = a)
    SELECT vm_id, min(other) AS group_id, count(*) AS group_size,
           (SELECT count(*) FROM arcs WHERE a = vm_id) AS neighbour_count
    FROM reached GROUP BY vm_id"""


def noisy_neighbour_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score VMs by their centrality in the noisy-neighbour graph.

    A VM that has high CPU whenever many others do is more likely to be causing the contention than affected by it.
    """
    return neighbours.rank_noisy_neighbours(Dataset(spark, data_dir).pairs)
