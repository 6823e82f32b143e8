"""Estimate the bytes each report scans in each storage layout.

On services that bill by bytes scanned, this determines the cost of a report. CSV always requires a
full scan. A Parquet query reads each file's footer and only the column chunks it needs, and the
partitioned layout also allows partition pruning by region. Chunk sizes come from the footers,
which the executors fetch without reading the data.
"""

import re
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, HadoopFileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tillroll import files
from tillroll.functions.money import percent
from tillroll.plans.etl import BY_REGION_DIR, FLAT_DIR
from tillroll.schema import CLEAN_ORDER_SCHEMA, table_schema
from tillroll.sources.parquet import REGION_COLUMN, list_files

TARGET_SAVING_PCT = 85

_MAX_CONCURRENT_FOOTER_READS = 16
_URI_PATTERN = re.compile(r"(\w+:(?://[^/]*)?)(.*)", re.DOTALL)

REPORT_COLUMNS = {
    "regional": (
        "CustomerRegion",
        "OrderID",
        "Quantity",
        "NetSales",
        "Profit",
        "ProfitMarginPct",
    ),
    "category": ("ProductCategory", "OrderID", "NetSales", "Profit"),
    "payment_shipping": ("PaymentMethod", "ShippingStatus", "OrderID", "NetSales"),
    "monthly": ("YearMonth", "OrderID", "NetSales", "Profit"),
}


def read_column_sizes(parquet_files: DataFrame) -> DataFrame:
    """Return the stored ``Bytes`` per ``path`` and ``ColumnName``; a null name denotes the footer.

    Each task fetches a batch of footers concurrently. Remote files are opened through Hadoop
    file systems, using the session's storage settings and credentials.
    """
    hadoop_conf = (
        parquet_files.sparkSession._jsparkSession.sessionState().newHadoopConf()
    )
    storage_settings = dict(hadoop_conf.getValByRegex(r"^d?fs\."))
    output_schema = table_schema(
        parquet_files.schema, ColumnName=StringType(), Bytes=LongType()
    )

    def read_sizes_from_footer(filesystem: FileSystem, path: str) -> Counter:
        footer = pq.read_metadata(path, filesystem=filesystem)
        sizes = Counter({None: footer.serialized_size})
        for row_group in map(footer.row_group, range(footer.num_row_groups)):
            for chunk in map(row_group.column, range(row_group.num_columns)):
                sizes[chunk.path_in_schema] += chunk.total_compressed_size
        return sizes

    def append_column_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        @cache
        def get_filesystem(fs_uri: str) -> FileSystem:
            if fs_uri.startswith("file:"):
                return LocalFileSystem()
            return HadoopFileSystem(fs_uri, port=0, extra_conf=storage_settings)

        with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
            for batch in filter(len, batches):
                fs_uris, paths = zip(
                    *(_URI_PATTERN.match(uri.as_py()).groups() for uri in batch["path"])
                )
                sizes_per_file = list(
                    pool.map(
                        read_sizes_from_footer, map(get_filesystem, fs_uris), paths
                    )
                )
                rows = batch.take(
                    np.repeat(range(len(batch)), list(map(len, sizes_per_file)))
                )
                column_names, byte_counts = map(
                    pa.array, zip(*chain(*(sizes.items() for sizes in sizes_per_file)))
                )
                yield rows.append_column("ColumnName", column_names).append_column(
                    "Bytes", byte_counts
                )

    return parquet_files.mapInArrow(append_column_sizes, output_schema)


def estimate_scan_costs(
    spark: SparkSession, csv_path: str, output_dir: str
) -> DataFrame:
    """Estimate bytes scanned and savings per report for the table loaded from ``csv_path``.

    ``Scope`` is ``all_regions`` for the full report and ``one_region`` for the report filtered to
    ``CustomerRegion``. ``MeetsTarget`` is true if the partitioned layout saves at least 85%.
    """
    csv_files = spark.read.load(csv_path, format="binaryFile", recursiveFileLookup=True)
    csv_bytes = csv_files.select(F.sum("length")).scalar()

    partition_schema = StructType([CLEAN_ORDER_SCHEMA[REGION_COLUMN]])
    flat_files, partitioned_files = (
        list_files(spark, files.child(output_dir, layout), partition_schema).withColumn(
            "IsFlat", F.lit(layout == FLAT_DIR)
        )
        for layout in (FLAT_DIR, BY_REGION_DIR)
    )
    parquet_files = flat_files.unionByName(partitioned_files).repartition(
        spark.sparkContext.defaultParallelism
    )
    report_structs = [
        F.struct(F.lit(name).alias("Report"), F.lit(list(columns)).alias("Needs"))
        for name, columns in REPORT_COLUMNS.items()
    ]
    scanned_chunks = (
        read_column_sizes(parquet_files)
        .select("*", F.inline(F.array(*report_structs)))
        .filter("ColumnName is null or array_contains(Needs, ColumnName)")
    )
    bytes_by_scope = scanned_chunks.groupingSets(
        [["Report"], ["Report", "CustomerRegion"]], "Report", "CustomerRegion"
    ).agg(
        F.expr(
            "if(grouping(CustomerRegion) = 1, 'all_regions', 'one_region') as Scope"
        ),
        F.expr("sum(Bytes) filter (where IsFlat) as FlatBytes"),
        F.expr("sum(Bytes) filter (where not IsFlat) as PartitionedBytes"),
    )
    total_flat_bytes = F.max("FlatBytes").over(Window.partitionBy("Report"))
    return (
        bytes_by_scope.withColumns(
            {"FlatBytes": total_flat_bytes, "CsvBytes": csv_bytes}
        )
        .filter("PartitionedBytes is not null")
        .select(
            "Report",
            "Scope",
            "CustomerRegion",
            "CsvBytes",
            "FlatBytes",
            "PartitionedBytes",
            percent("CsvBytes - FlatBytes", "CsvBytes").alias("FlatSaving_Pct"),
            percent("CsvBytes - PartitionedBytes", "CsvBytes").alias(
                "PartitionedSaving_Pct"
            ),
        )
        .withColumn("MeetsTarget", F.col("PartitionedSaving_Pct") >= TARGET_SAVING_PCT)
    )
