"""CSV folders, written so that every text value reads back unchanged.

Quoted values may hold line breaks, so a line is not always a record.  Files are
still read in splits by many tasks: a first pass counts the quotes of every split,
which tells whether the next one starts inside a quoted value, and a second one
joins lines to records.  Only records that cross a border are put together after.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The functions below run inside Python workers; ship them with the task so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Writing keeps leading and trailing spaces (Spark trims them by default when
# writing), quotes any value holding the separator, a quote or a line break,
# and writes an empty text as "" while a null stays an empty field.  Reading
# maps only the unquoted empty field to null, so "" reads back as empty text.
_WRITE = {"header": "true", "ignoreLeadingWhiteSpace": "false",
          "ignoreTrailingWhiteSpace": "false", "escape": '"', "emptyValue": '""'}
_READ = {"header": "true", "ignoreLeadingWhiteSpace": "false",
         "ignoreTrailingWhiteSpace": "false", "escape": '"', "multiLine": "true",
         "mode": "FAILFAST", "nullValue": "\u0000", "emptyValue": "", "lineSep": "\n"}


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists",
              header: bool = True) -> None:
    """Write a folder of CSV parts, by default with a header; an existing folder is an error."""
    df.write.options(**_WRITE).option("sep", sep).option("header", header).mode(mode).csv(path)


class _Records:
    """Joins the lines of one split after another to records.

    ``place`` is -1 for a whole record, 1 for the start of one that goes on in the
    next split, and 0 for what a split adds to a record of an earlier one.
    """

    FIELDS = {"file": pa.string(), "start": pa.int64(), "place": pa.int32(), "first": pa.bool_(), "value": pa.string()}

    def __init__(self):
        self.split, self.open, self.rows = None, [], []

    def put(self, text: str, place: int) -> None:
        self.rows.append((*self.split, place, self.first and place != 0, text))
        self.first = False

    def end_split(self) -> None:
        if self.open:
            self.put("\n".join(self.open), 0 if self.continues else 1)

    def add(self, split: tuple[str, int], inside: int | None, lines: pa.Array) -> None:
        if split != self.split:
            self.end_split()
            if inside is None:
                raise ValueError("the splits of the files changed while they were read; run the job again")
            self.split, self.open, self.first = split, [], split[1] == 0
            self.inside = self.continues = inside
        quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) + self.inside
        texts, begin = lines.to_pylist(), 0
        for end in (np.flatnonzero(quotes % 2 == 0) + 1).tolist():
            self.put("\n".join(self.open + texts[begin:end]), 0 if self.continues else -1)
            self.open, self.continues, begin = [], 0, end
        self.open += texts[begin:]
        self.inside = int(quotes[-1] % 2)

    def taken(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * len(self.FIELDS)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, self.FIELDS.values())],
                                          list(self.FIELDS))


def _join_lines(batches):
    records = _Records()
    for batch in batches:
        files, starts = batch.column("file").to_pylist(), batch.column("start").to_numpy()
        borders = [i for i in range(1, len(files)) if starts[i] != starts[i - 1] or files[i] != files[i - 1]]
        for a, b in zip([0, *borders], [*borders, len(files)]):
            if b > a:
                records.add((files[a], int(starts[a])), batch.column("inside")[a].as_py(),
                            batch.column("value").slice(a, b - a))
        yield records.taken()
    records.end_split()
    yield records.taken()


def read_records(spark: SparkSession, path: str, header: bool) -> DataFrame:
    """``(value)``: every record of a CSV folder as text, line breaks in quotes included."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    quotes = lines.groupBy("file", "start").agg(
        F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("n"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    inside = quotes.select("file", "start", (F.coalesce(F.sum("n").over(before), F.lit(0)) % 2).alias("inside"))
    # One small row per split: some ten MB even for 100 TB.  The join keeps the order of lines.
    found = lines.join(F.broadcast(inside), ["file", "start"], "left").select("file", "start", "inside", "value") \
        .mapInArrow(_join_lines, "file string, start long, place int, first boolean, value string")
    order = Window.partitionBy("file").orderBy("start", "place")
    crossing = (found.where("place >= 0").withColumn("record", F.sum("place").over(order))
                .groupBy("file", "record").agg(
                    F.array_sort(F.collect_list(F.struct("start", "place", "value"))).alias("pieces"),
                    F.max("first").alias("first"))
                .select("first", F.array_join("pieces.value", "\n").alias("value")))
    records = found.where("place = -1").select("first", "value").unionByName(crossing)
    return records.where("value <> ''" + (" and not first" if header else "")).select("value")


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
             header: bool = True) -> DataFrame:
    """Read a CSV folder against a declared schema, quote-aware; by default its files have a header.

    Records end with a line feed outside quotes.  Large files are read by many tasks.
    """
    options = {name: value for name, value in _READ.items() if name != "header"} | {"sep": sep}
    ddl = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    return read_records(spark, path, header).select(F.from_csv("value", ddl, options).alias("row")).select("row.*")


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a CSV folder with a header and inferred column types."""
    return spark.read.options(**_READ).option("sep", sep).option("inferSchema", "true").csv(path)
