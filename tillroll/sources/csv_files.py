"""List the CSV files in a delivery and read their raw lines and headers."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import files
from tillroll.functions.text import percent_decode
from tillroll.sources.file_starts import read_first_row_per_file

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
HAS_TEXT_SQL = f"LineText not in ('', '{BYTE_ORDER_MARK}')"

# Matches the part files written by csv_archive.restore_files, each of which has its own header.
_DELIVERY_PART_PATTERN = r"^(.*/)?FileName=([^/]+)/Part=(-?\d+)/[^/]+$"

# Marker and metadata files created by writers. Any other name that Spark skips is reported.
_IGNORED_FILE_PATTERN = re.compile(
    r"_(SUCCESS|temporary|(common_|spark_)?metadata|(started|committed)_.*)|\.(.*\.crc|(?!.*csv).*)"
)


@dataclass(frozen=True)
class CsvFiles:
    """The UTF-8 files at ``path`` (a file, directory or glob), optionally limited to ``only``.

    ``multi_line`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """

    spark: SparkSession
    path: str
    multi_line: bool = False
    only: Sequence[str] = ()

    def lines(self) -> DataFrame:
        """Read each ``LineText`` with its ``Source`` file and position (``Split`` and ``Line``).

        Lines are delimited by line feeds. Carriage returns are kept unless they end the line.
        """
        paths = self._globs()
        reader = self.spark.read.option("recursiveFileLookup", True)
        try:
            if self.multi_line:
                # Records that do not fit the schema keep their raw text in the corrupt record column.
                raw_df = reader.schema("only_field string, record string").csv(
                    paths,
                    multiLine=True,
                    escape='"',
                    columnNameOfCorruptRecord="record",
                )
                record_sql = r"trim(both '\r\n' from coalesce(record, only_field, ''))"
                text_sql = f"trim(leading '{BYTE_ORDER_MARK}' from {record_sql})"
            else:
                raw_df = reader.text(paths, lineSep="\n")
                text_sql = (
                    r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
                )
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise FileNotFoundError(f"No CSV input at {self.path}") from error
            raise
        return raw_df.selectExpr(
            "_metadata.file_path as Source",
            "_metadata.file_block_start as Split",
            "monotonically_increasing_id() as Line",
            f"{text_sql} as LineText",
        )

    def first_lines(self) -> DataFrame:
        """Return ``HeaderText`` (first non-empty line), ``FileName`` and ``Part`` per ``Source``.

        Executors stop reading each file at that line. A file with only empty lines has a null
        header. ``FileName`` is relative to the input directory, so file order stays the same if
        that directory is moved.
        """
        first_rows = read_first_row_per_file(
            self.spark,
            lambda session: replace(self, spark=session).lines().filter(HAS_TEXT_SQL),
        )
        file_listing = self.spark.read.load(
            self._globs(), "binaryFile", recursiveFileLookup=True
        )
        sources = file_listing.selectExpr("_metadata.file_path as Source")
        headers = find_header_lines(
            first_rows.unionByName(sources, allowMissingColumns=True)
        )

        relative_path = F.regexp_replace("Source", self._folder_pattern(), "")
        parent_dir, name, part = (
            F.regexp_extract(relative_path, _DELIVERY_PART_PATTERN, n)
            for n in (1, 2, 3)
        )
        encoded_name = F.when(name == "", relative_path).otherwise(
            F.concat(parent_dir, percent_decode(name))
        )
        return headers.withColumns(
            {
                "FileName": percent_decode(encoded_name),
                "Part": F.nvl(part.try_cast("bigint"), F.lit(0)),
            }
        )

    def hidden(self) -> list[str]:
        """List files and directories that Spark skips because their names start with _ or a dot."""
        hidden_paths: list[str] = []
        for depth in count():
            level_glob = files.child(self.path, *"*" * depth)
            if not files.matches_any(self.spark, level_glob):
                return hidden_paths
            for path in files.glob(self.spark, files.child(level_glob, "[_.]*")):
                relative_path = re.sub(self._folder_pattern(), "", path)
                *parent_dirs, name = relative_path.split("/")
                if not (
                    _IGNORED_FILE_PATTERN.fullmatch(name)
                    or any(d[0] in "_." for d in parent_dirs)
                ):
                    hidden_paths.append(relative_path)

    def _globs(self) -> list[str]:
        return [files.escape_glob(path) for path in self.only] or [self.path]

    def _folder_pattern(self) -> str:
        """Return a regex matching a file's URI up to the deepest non-glob directory in ``path``."""
        filesystem, hadoop_path = files.resolve_hadoop_path(self.spark, self.path)
        base_dir = filesystem.makeQualified(hadoop_path)
        while not (base_dir.isRoot() or filesystem.isDirectory(base_dir)):
            base_dir = base_dir.getParent()
        return rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{base_dir.depth()}}}/"


def find_header_lines(lines: DataFrame) -> DataFrame:
    """Return the first non-empty line per ``Source`` as ``HeaderText``, or null if there is none."""
    header_sql = f"min(if({HAS_TEXT_SQL}, struct(Split, Line, LineText), null)).LineText as HeaderText"
    return lines.groupBy("Source").agg(F.expr(header_sql))
