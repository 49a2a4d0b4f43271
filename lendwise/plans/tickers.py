"""Jobs over the two ticker-list files (``A.txt`` and ``B.txt``).

Lines are compared as exact text throughout: case, spaces, tabs, carriage
returns and Unicode all count, and the empty line is a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.columns import is_blank
from lendwise.operators.sets import counts_per_source, union_distinct
from lendwise.operators.sketches import DISTINCT_RSD
from lendwise.sources.sinks import write_key_value
from lendwise.sources.tables import TICKER_LINES, read_table
from lendwise.sources.text import scan_lines, with_file_positions

FILE_A, FILE_B = "A.txt", "B.txt"
# A market code of ASCII digits, one space, and a ticker without white space.
CODED_TICKER = r"^([0-9]+) ([^\s\p{Z}]+)\z"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TICKER_LINES)


def ticker_list_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct line of both files once, in binary order."""
    lines = _lines(spark, folder)
    a = lines.where(F.col("file_name") == FILE_A).select("line")
    b = lines.where(F.col("file_name") == FILE_B).select("line")
    return union_distinct(a, b)


def merge_line_files(spark: SparkSession, paths: list[str], out: str) -> None:
    """Merge text files into one sorted list of distinct lines.

    Each output line is the input line followed by a tab (an empty value);
    an existing output folder is refused.
    """
    frames = [scan_lines(spark, p).select("line") for p in paths]
    write_key_value(union_distinct(*frames), "line", None, out)


def ticker_list_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Lines present in both files, with their line counts in each."""
    counts = counts_per_source(_lines(spark, folder), "line", "file_name", [FILE_A, FILE_B])
    return (counts.where((F.col("n_0") > 0) & (F.col("n_1") > 0))
            .select("line", F.col("n_0").alias("n_a"), F.col("n_1").alias("n_b")))


def one_letter_apart(left: DataFrame, right: DataFrame, text: str, within: str) -> DataFrame:
    """Pairs (``a``, ``b``) of rows whose texts differ by one inserted, deleted or replaced character.

    ``left`` and ``right`` hold distinct texts, none in both, and are compared where
    ``within`` is equal.  Texts meet by what is left without one character: with its
    place for a replaced one, and against the whole other text for an inserted
    one.  So each pair meets exactly once, and all that meet belong together.
    """
    letters = F.sequence(F.lit(1), F.length(text))

    def without(place):
        return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))

    def keyed(df: DataFrame, name: str, whole: int, shorter: int) -> DataFrame:
        replaced = F.transform(letters, lambda place: F.struct(place.alias("place"), without(place).alias("rest")))
        inserted = F.transform(F.array_distinct(F.transform(letters, without)),
                               lambda rest: F.struct(F.lit(shorter).alias("place"), rest.alias("rest")))
        itself = F.array(F.struct(F.lit(whole).alias("place"), F.col(text).alias("rest")))
        return df.where(F.length(text) > 0).select(
            F.col(within).alias("within"), F.struct(*df.columns).alias(name), F.explode(F.concat(replaced, inserted, itself)).alias("key"))

    return keyed(left, "a", 0, -1).join(keyed(right, "b", -1, 0), ["within", "key"]).select("a", "b")


def misspelt_ticker_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of one file only that differ by one character from a line of the other file only, under the same code."""
    counts = (counts_per_source(_lines(spark, folder).where(~is_blank("line")), "line", "file_name", [FILE_A, FILE_B])
              .withColumn("code", F.regexp_extract("line", "^[^ \t]*", 0)))
    pairs = one_letter_apart(counts.where("n_0 > 0 and n_1 = 0"), counts.where("n_1 > 0 and n_0 = 0"), "line", "code")
    return pairs.select(F.col("a.line").alias("line_a"), F.col("b.line").alias("line_b"),
                        F.col("a.n_0").alias("n_a"), F.col("b.n_1").alias("n_b"))


def ticker_multi_code(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers listed under two or more distinct market codes.

    Lines not of the exact form ``<digits> <ticker>`` are ignored.  Codes are
    deduplicated per ticker before they are gathered, so a ticker repeated
    on many lines contributes one row per code.
    """
    coded = (_lines(spark, folder).where(F.col("line").rlike(CODED_TICKER))
             .select(F.regexp_extract("line", CODED_TICKER, 2).alias("ticker"),
                     F.regexp_extract("line", CODED_TICKER, 1).alias("code"))
             .distinct())
    return (coded.groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("n_codes"), F.sort_array(F.collect_list("code")).alias("codes"))
            .where(F.col("n_codes") >= 2))


def line_scan_concat(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of all files, repeats kept, with each line's position in its file."""
    lines = _lines(spark, folder)
    return with_file_positions(lines).select("file_name", "position", "line")


def approx_distinct_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Exact line count and a HyperLogLog++ estimate of distinct lines per file."""
    return (_lines(spark, folder).groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.approx_count_distinct("line", DISTINCT_RSD).alias("approx_distinct")))


TICKER_LIST_MERGE_SQL = (
    "SELECT line FROM (SELECT line FROM ticker_lines WHERE file_name = 'A.txt' UNION "
    "SELECT line FROM ticker_lines WHERE file_name = 'B.txt') ORDER BY line")
TICKER_LIST_OVERLAP_SQL = (
    "SELECT line, count(*) FILTER (WHERE file_name = 'A.txt')::BIGINT AS n_a, "
    "count(*) FILTER (WHERE file_name = 'B.txt')::BIGINT AS n_b FROM ticker_lines GROUP BY line "
    "HAVING n_a > 0 AND n_b > 0")
TICKER_MULTI_CODE_SQL = (
    r"WITH c AS (SELECT DISTINCT regexp_extract(line, '^([0-9]+) ([^\s\pZ]+)$', 2) AS ticker, "
    r"regexp_extract(line, '^([0-9]+) ([^\s\pZ]+)$', 1) AS code FROM ticker_lines "
    r"WHERE regexp_matches(line, '^([0-9]+) ([^\s\pZ]+)$')) "
    "SELECT ticker, count(*)::BIGINT AS n_codes, list_sort(list(code)) AS codes FROM c "
    "GROUP BY ticker HAVING count(*) >= 2")
LINE_SCAN_CONCAT_SQL = (
    "SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY line_id) - 1)::BIGINT "
    "AS position, line FROM ticker_lines")
MISSPELT_TICKER_LINES_SQL = r"""
WITH l AS (SELECT line, regexp_extract(line, '^[^ \t]*') AS code, count(*) FILTER (file_name = 'A.txt')::BIGINT AS n_a,
                  count(*) FILTER (file_name = 'B.txt')::BIGINT AS n_b
           FROM ticker_lines WHERE regexp_replace(line, '[\s\pZ]', '', 'g') <> '' GROUP BY ALL)
SELECT a.line AS line_a, b.line AS line_b, a.n_a, b.n_b FROM l a JOIN l b USING (code)
WHERE a.n_b = 0 AND b.n_a = 0 AND abs(length(a.line) - length(b.line)) <= 1 AND (
      (length(a.line) = length(b.line)
       AND len(list_filter(range(1, length(a.line) + 1), lambda i: substring(a.line, i, 1) <> substring(b.line, i, 1))) = 1)
   OR (length(a.line) = length(b.line) + 1
       AND len(list_filter(range(1, length(a.line) + 1), lambda i: left(a.line, i - 1) || substring(a.line, i + 1) = b.line)) > 0)
   OR (length(b.line) = length(a.line) + 1
       AND len(list_filter(range(1, length(b.line) + 1), lambda i: left(b.line, i - 1) || substring(b.line, i + 1) = a.line)) > 0))
"""
