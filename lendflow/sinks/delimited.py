"""Delimited text formats that match partner requirements and round-trip without loss."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lendflow.sinks.files import HadoopFileSystem
from lendflow.sinks.outputs import OUTPUT_COLUMN, OutputFolder

MALFORMED_COLUMN = "malformed_record"
HEADER_PART = "header.csv"


@dataclass(frozen=True)
class DelimitedFormat:
    """A CSV dialect. Values with a separator, quote or line break are quoted; nulls are empty."""

    separator: str
    header: bool = True
    quote_all: bool = False

    def write(self, outputs: OutputFolder, name: str, df: DataFrame) -> None:
        """Publish ``df`` as one output. Any sort order is preserved across files in name order."""
        with outputs.publish(name) as path:
            self._writer(df).csv(path)

    def write_parts(self, path: str, df: DataFrame) -> None:
        """Write a header file and headerless part files for use with ``list_ordered_parts``."""
        self._writer(df).option("header", False).csv(path)
        header = self.header_line(df.columns)
        HadoopFileSystem(df.sparkSession, path).write_text(
            f"{path}/{HEADER_PART}", header
        )

    def write_each(
        self,
        outputs: OutputFolder,
        names: Iterable[str],
        df: DataFrame,
        name_col: Column,
        columns: Sequence[Column | str],
        order_by: Sequence[str] = (),
    ) -> None:
        """Publish ``columns`` of ``df`` as one output per name, in a single pass.

        A large output is split across several files. An empty one contains only its header.
        """
        output_df = df.select(*columns, name_col.alias(OUTPUT_COLUMN))
        header = self.header_line(output_df.columns[:-1])
        if order_by:
            output_df = output_df.orderBy(OUTPUT_COLUMN, *order_by)
        else:
            output_df = output_df.hint("rebalance", OUTPUT_COLUMN)
        outputs.publish_each(
            names,
            self._writer(output_df).partitionBy(OUTPUT_COLUMN).csv,
            lambda path: outputs.files.write_text(f"{path}/part-00000.csv", header),
        )

    def header_line(self, column_names: Sequence[str]) -> str:
        """Return the header line for these columns, or ``''`` if the format has no header."""
        fields = [f'"{name}"' if self.quote_all else name for name in column_names]
        return self.separator.join(fields) + "\n" if self.header else ""

    def read(
        self, spark: SparkSession, paths: Iterable[str], column_names: Sequence[str]
    ) -> DataFrame:
        """Read published outputs as string columns; a header mismatch fails the read.

        Each row also includes its ``file_name``, its output name and, if it has the wrong number
        of fields, its raw text in ``MALFORMED_COLUMN``.
        """
        file_name = F.col("_metadata.file_path")
        return (
            self._reader(spark, column_names)
            .csv(list(paths))
            .withColumns(
                {
                    "file_name": file_name,
                    OUTPUT_COLUMN: F.element_at(F.split(file_name, "/"), -3),
                }
            )
        )

    def _options(self) -> dict[str, str | bool]:
        return {
            "sep": self.separator,
            "header": self.header,
            "escape": '"',
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.options(
            **self._options(), quoteAll=self.quote_all, emptyValue=""
        )

    def _reader(
        self, spark: SparkSession, column_names: Sequence[str]
    ) -> DataFrameReader:
        fields = [
            StructField(name, StringType())
            for name in [*column_names, MALFORMED_COLUMN]
        ]
        return spark.read.schema(StructType(fields)).options(
            **self._options(),
            multiLine=True,
            enforceSchema=False,
            columnNameOfCorruptRecord=MALFORMED_COLUMN,
        )


def list_ordered_parts(fs: HadoopFileSystem, path: str) -> list[str]:
    """List the files written by ``write_parts`` in concatenation order, header first."""
    # Task numbers can exceed their five-digit padding, so longer names must sort last.
    parts = sorted(fs.find(path, "part-*"), key=len)
    return [f"{path}/{name}" for name in (HEADER_PART, *parts)]


PLAIN_CSV = DelimitedFormat(",", header=False)
QUOTED_CSV = DelimitedFormat(",", quote_all=True)
TAB_SEPARATED = DelimitedFormat("\t")
PIPE_SEPARATED = DelimitedFormat("|")
