"""Read and write result tables in a relational database over JDBC.

Executors load a batch into a staging table in parallel. A single statement then inserts the rows with new keys into
the target, so writes are atomic and idempotent: replayed batches and retried tasks do not create duplicates.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import timedelta

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from loadloom.functions.clock import EPOCH, TimeRange, timestamp_literal
from loadloom.runtime import cached
from loadloom.schemas import INTEGER, MAX_ID_LENGTH, REAL, TEXT, TIME, TableSpec
from loadloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StoredColumn:
    """A database column and the expression that populates it."""

    name: str
    sql_type: str
    value: Column


class StandardDialect:
    """Dialect for databases, such as PostgreSQL, whose standard SQL types store every value losslessly."""

    types: Mapping[DataType, str] = {
        TIME: "TIMESTAMP WITH TIME ZONE",
        TEXT: f"VARCHAR({MAX_ID_LENGTH})",
        REAL: "DOUBLE PRECISION",
        INTEGER: "BIGINT",
    }

    def store(
        self, name: str, data_type: DataType, value: Column
    ) -> list[StoredColumn]:
        """Encode a field as one or more database columns. The first has the field's name."""
        return [StoredColumn(name, self.types[data_type], value)]

    def restore(self, name: str, data_type: DataType) -> Column:
        """Decode a field from its database columns."""
        return F.col(name)

    def time_literal(self, micros: int) -> str:
        """Format epoch microseconds as a SQL literal that can be compared with a stored timestamp."""
        return f"TIMESTAMP WITH TIME ZONE '{EPOCH + timedelta(microseconds=micros)}'"


class DerbyDialect(StandardDialect):
    """Dialect for Apache Derby, which ships with Spark. Three types need custom encoding to avoid data loss.

    Timestamps are local times in the JVM time zone, so instants are stored as epoch microseconds. String comparisons
    ignore trailing spaces, so the length is stored in an extra column and included in keys. Doubles cannot be NaN or
    infinite, so an extra column encodes those values.
    """

    _NON_FINITE = (float("nan"), float("inf"), float("-inf"))

    def store(
        self, name: str, data_type: DataType, value: Column
    ) -> list[StoredColumn]:
        if data_type == TIME:
            return [StoredColumn(name, "BIGINT", F.unix_micros(value))]
        if data_type == TEXT:
            # Derby measures length in UTF-16 code units, and one character can take two.
            text_col = StoredColumn(name, f"VARCHAR({2 * MAX_ID_LENGTH})", value)
            return [
                text_col,
                StoredColumn(f"{name}_length", "INTEGER", F.length(value)),
            ]
        if data_type == REAL:
            non_finite_code = F.nullif(
                F.array_position(F.lit(list(self._NON_FINITE)), value), F.lit(0)
            ).cast("int")
            finite_col = StoredColumn(
                name, "DOUBLE", F.when(non_finite_code.isNull(), value)
            )
            return [
                finite_col,
                StoredColumn(f"{name}_non_finite", "INTEGER", non_finite_code),
            ]
        return super().store(name, data_type, value)

    def restore(self, name: str, data_type: DataType) -> Column:
        if data_type == TIME:
            return F.timestamp_micros(name)
        if data_type == TEXT:
            # Using an expression prevents predicate pushdown, so filters run in Spark and compare bytewise.
            return F.left(name, f"{name}_length")
        if data_type == REAL:
            return F.coalesce(
                name,
                F.get(F.lit(list(self._NON_FINITE)), F.col(f"{name}_non_finite") - 1),
            )
        return super().restore(name, data_type)

    def time_literal(self, micros: int) -> str:
        return str(micros)


def _quote_identifiers(names: list[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


@dataclass(frozen=True)
class Database:
    """A JDBC database that every executor can connect to. Rows that violate table constraints go to ``quarantine``.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    quarantine: Warehouse
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @property
    def dialect(self) -> StandardDialect:
        return (
            DerbyDialect() if self.url.startswith("jdbc:derby:") else StandardDialect()
        )

    def table(self, spec: TableSpec) -> "DatabaseTable":
        return DatabaseTable(self, spec)

    def execute(self, statement: str) -> None:
        """Execute a statement in its own transaction."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as cursor:
            cursor.executeUpdate(statement)

    def has_table(self, name: str) -> bool:
        """Return whether a table with the given unquoted name exists in the connection's current schema."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            with closing(
                metadata.getTables(None, connection.getSchema(), stored_name, None)
            ) as tables:
                return tables.next()

    def reader(self, **options: object) -> DataFrameReader:
        """Return a JDBC reader configured for this database."""
        defaults = {"url": self.url, "fetchsize": 10_000}
        return self.spark.read.format("jdbc").options(
            **{**defaults, **self.options, **options}
        )

    def read_slices(self, table: str, predicates: list[str]) -> DataFrame:
        """Read a table with one partition and connection per SQL predicate. The ``predicates`` must not overlap."""
        return self.reader().jdbc(self.url, table, predicates=predicates)

    def load(self, df: DataFrame, table: str) -> None:
        """Insert rows from the executors, using at most ``max_connections`` connections."""
        options = {
            "url": self.url,
            "batchsize": 10_000,
            **self.options,
            "numPartitions": self.max_connections,
        }
        df.write.format("jdbc").options(**options, dbtable=table).mode("append").save()

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Open a connection through Spark's JDBC connection factory, so the same options and JARs apply."""
        jvm = self.spark._jvm
        sql = jvm.org.apache.spark.sql
        scala_options = jvm.PythonUtils.toScalaMap(dict(self.options))
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "none", scala_options
        )
        with closing(
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        ) as connection:
            yield connection


@dataclass(frozen=True)
class DatabaseTable:
    """A database table that streaming jobs and the dashboard can use in place of a Parquet table."""

    database: Database
    spec: TableSpec

    def definition(self) -> str:
        """Build the CREATE TABLE statement, including not-null constraints and the primary key."""
        column_defs, constraints = [], []
        for name in self.spec.columns:
            db_columns = self._stored([name])
            if name not in self.spec.required:
                column_defs += [
                    f'"{column.name}" {column.sql_type}' for column in db_columns
                ]
            elif name in self.spec.key or len(db_columns) == 1:
                column_defs += [
                    f'"{column.name}" {column.sql_type} NOT NULL'
                    for column in db_columns
                ]
            else:
                column_defs += [
                    f'"{column.name}" {column.sql_type}' for column in db_columns
                ]
                constraints.append(
                    "CHECK ("
                    + " OR ".join(
                        f'"{column.name}" IS NOT NULL' for column in db_columns
                    )
                    + ")"
                )
        if self.spec.key:
            constraints.append(f"PRIMARY KEY ({_quote_identifiers(self._key)})")
        return f"CREATE TABLE {self.spec.name} ({', '.join(column_defs + constraints)})"

    def create(self) -> "DatabaseTable":
        """Create the table if it does not exist."""
        if not self.database.has_table(self.spec.name):
            self.database.execute(self.definition())
        return self

    def append(self, df: DataFrame) -> None:
        """Quarantine invalid rows and insert the rest, skipping existing keys if the table has a key. Errors propagate."""
        with cached(df.withColumn("violation", self.spec.violation)) as checked_df:
            total_count, rejected_count = checked_df.agg(
                F.count("*"), F.count("violation")
            ).first()
            if rejected_count:
                quarantine = self.database.quarantine.table(
                    self.spec.variant(partitions=self.spec.partitions[:1])
                )
                write = (
                    quarantine.insert_missing if self.spec.key else quarantine.append
                )
                write(checked_df.filter(F.isnotnull("violation")))
            if total_count > rejected_count:
                columns = [
                    column.value.alias(column.name)
                    for column in self._stored(self.spec.columns)
                ]
                self.create()._insert(
                    checked_df.filter(F.isnull("violation")).select(*columns)
                )

    def run_writer(self) -> Callable[[DataFrame], None]:
        """Return the batch writer for a streaming job. Existing keys are skipped on the database side."""
        return self.append

    def read(self) -> DataFrame:
        """Read all rows in parallel, partitioned by time range."""
        return self._read_where(F.lit(True))

    def read_range(self, time_range: TimeRange) -> DataFrame:
        """Read the rows in a time range in parallel. The filter is pushed down and uses the primary key."""

        def encode_timestamp(timestamp: Column) -> Column:
            return self.database.dialect.store(self._time, TIME, timestamp)[0].value

        predicate = F.col(self._time) >= encode_timestamp(
            timestamp_literal(time_range.start)
        )
        if time_range.end is not None:
            predicate &= F.col(self._time) <= encode_timestamp(
                timestamp_literal(time_range.end)
            )
        return self._read_where(predicate)

    @property
    def _time(self) -> str:
        return self.spec.partitions[0].source

    @property
    def _key(self) -> list[str]:
        return [column.name for column in self._stored(self.spec.key)]

    def _stored(self, names: Iterable[str]) -> list[StoredColumn]:
        encode = self.database.dialect.store
        return [
            column
            for name in names
            for column in encode(name, self.spec.columns[name], F.col(name))
        ]

    def _read_where(self, predicate: Column) -> DataFrame:
        df = self.database.read_slices(
            self.spec.name, self._even_slices(predicate)
        ).filter(predicate)
        decode = self.database.dialect.restore
        return df.select(
            *(
                decode(name, data_type).alias(name)
                for name, data_type in self.spec.columns.items()
            )
        )

    def _even_slices(self, predicate: Column) -> list[str]:
        """Build time-range predicates that split the matching rows into partitions of similar size.

        Equal-width ranges are prone to skew: one outlier timestamp could put all other rows in the last partition.
        """
        time_col = _quote_identifiers([self._time])
        dialect = self.database.dialect
        num_partitions = self.database.max_connections
        counts_query = f'SELECT {time_col}, COUNT(*) AS "weight" FROM {self.spec.name} GROUP BY {time_col}'
        micros = F.unix_micros(dialect.restore(self._time, TIME))
        quantiles_expr = F.percentile(
            micros, [i / num_partitions for i in range(num_partitions)], F.col("weight")
        )
        quantiles = (
            self.database.reader(query=counts_query)
            .load()
            .filter(predicate)
            .agg(quantiles_expr)
            .first()[0]
            or []
        )
        boundaries = [
            dialect.time_literal(start)
            for start in sorted(set(map(int, quantiles)))[1:]
        ]
        lower_bounds = [
            "1 = 1",
            *(f"{time_col} >= {boundary}" for boundary in boundaries),
        ]
        upper_bounds = [
            *(f"{time_col} < {boundary}" for boundary in boundaries),
            "1 = 1",
        ]
        return [
            f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds)
        ]

    def _insert(self, df: DataFrame) -> None:
        target = self.spec.name
        if not self.spec.key:
            self.database.load(df, target)
            return
        staging = f"staging_{uuid.uuid4().hex}"
        column_defs = ", ".join(
            f'"{column.name}" {column.sql_type}'
            for column in self._stored(self.spec.columns)
        )
        join_condition = " AND ".join(f't."{name}" = s."{name}"' for name in self._key)
        self.database.execute(f"CREATE TABLE {staging} ({column_defs})")
        try:
            self.database.load(df, staging)
            self.database.execute(
                f"INSERT INTO {target} ({_quote_identifiers(df.columns)}) SELECT DISTINCT {_quote_identifiers(df.columns)} "
                f"FROM {staging} s WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE {join_condition})"
            )
        finally:
            self.database.execute(f"DROP TABLE {staging}")
