"""Jobs over raw lab export lines (``csv_lines``): schema inference, header
reports, line-quality reports and typed ingestion with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.samples import FEATURES
from cellar.session import work_dir
from cellar.sources import exports as ex
from cellar.sources.storage import write_table
from cellar.sources.tables import CSV_LINES, read_table

# Export text cleaned the same way in DuckDB: one trailing CR, then one BOM.
_LINES_SQL = """
lines AS (
  SELECT file_path, line_no, line,
         CASE WHEN starts_with(regexp_replace(line, '\\r$', ''), chr(65279))
              THEN substr(regexp_replace(line, '\\r$', ''), 2) ELSE regexp_replace(line, '\\r$', '') END AS text,
         ends_with(line, chr(13)) AS had_cr,
         starts_with(regexp_replace(line, '\\r$', ''), chr(65279)) AS had_bom
  FROM csv_lines),
heads AS (SELECT file_path, text AS header_text, had_bom AS header_bom, string_split(text, ';') AS raw_names
          FROM lines WHERE line_no = 1)"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.export_lines(read_table(spark, tables_dir, CSV_LINES))


def _column_values(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Per (file, header position): value counts and inferred type of data lines.

    Every non-empty line after the header is data (repeated headers included);
    trimmed empty or absent fields are NULL.
    """
    lines = _lines(spark, tables_dir)
    heads = ex.export_headers(lines)
    body = ex.with_headers(lines, heads.select("file_path", "n_columns")).where(F.col("text") != "")
    cells = body.select(
        "file_path",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(1), F.col("n_columns")),
                lambda p: F.nullif(F.try_element_at(F.col("fields"), p), F.lit("")),
            )
        ).alias("pos0", "v"),
    )
    stats = cells.groupBy("file_path", (F.col("pos0") + 1).alias("position")).agg(
        F.count("v").alias("n_values"),
        F.count_if(F.col("v").isNull()).alias("n_nulls"),
        F.bool_and(F.col("v").isNull() | ex.is_int32(F.col("v"))).alias("_all_int"),
        F.bool_and(F.col("v").isNull() | ex.is_decimal(F.col("v"))).alias("_all_dec"),
    )
    return heads, stats


def _inferred(n_values, all_int, all_dec):
    return (
        F.when(F.coalesce(n_values, F.lit(0)) == 0, F.lit("string"))
        .when(all_int, F.lit("int"))
        .when(all_dec, F.lit("double"))
        .otherwise(F.lit("string"))
    )


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema a header-and-inference read of each export yields, per column."""
    heads, stats = _column_values(spark, tables_dir)
    cols = heads.select("file_path", F.posexplode("raw_names").alias("pos0", "raw_name")).select(
        "file_path", (F.col("pos0") + 1).alias("position"), "raw_name"
    )
    j = cols.join(stats, ["file_path", "position"], "left")
    return j.select(
        "file_path",
        F.col("position").cast("int"),
        "raw_name",
        _inferred(F.col("n_values"), F.col("_all_int"), F.col("_all_dec")).alias("inferred_type"),
        F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
        F.coalesce("n_nulls", F.lit(0)).cast("bigint").alias("n_nulls"),
    )


_CELLS_SQL = """
body AS (
  SELECT l.file_path, h.raw_names, string_split(l.text, ';') AS f
  FROM lines l JOIN heads h USING (file_path) WHERE l.line_no > 1 AND l.text <> ''),
cells AS (
  SELECT file_path, p AS position,
         nullif(trim(CASE WHEN p <= len(f) THEN f[p] END, ' '), '') AS v
  FROM (SELECT *, unnest(range(1, len(raw_names) + 1)) AS p FROM body)),
stats AS (
  SELECT file_path, position, count(v) AS n_values, count(*) FILTER (WHERE v IS NULL) AS n_nulls,
         bool_and(v IS NULL OR (regexp_full_match(v, '[+-]?[0-9]+')
                                AND TRY_CAST(v AS BIGINT) BETWEEN -2147483648 AND 2147483647)) AS all_int,
         bool_and(v IS NULL OR regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')) AS all_dec
  FROM cells GROUP BY ALL),
cols AS (
  SELECT file_path, CAST(p AS INTEGER) AS position, raw_names[p] AS raw_name
  FROM (SELECT *, unnest(range(1, len(raw_names) + 1)) AS p FROM heads)),
typed AS (
  SELECT c.*, CASE WHEN coalesce(s.n_values, 0) = 0 THEN 'string' WHEN s.all_int THEN 'int'
                   WHEN s.all_dec THEN 'double' ELSE 'string' END AS inferred_type,
         coalesce(s.n_values, 0) AS n_values, coalesce(s.n_nulls, 0) AS n_nulls
  FROM cols c LEFT JOIN stats s USING (file_path, position))"""

CSV_SCAN_SQL = f"""
WITH {_LINES_SQL},{_CELLS_SQL}
SELECT file_path, position, raw_name, inferred_type, CAST(n_values AS BIGINT) AS n_values,
       CAST(n_nulls AS BIGINT) AS n_nulls
FROM typed
"""


def header_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct header spellings and how many files use each."""
    heads = ex.export_headers(_lines(spark, tables_dir))
    return heads.groupBy("header_text").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.first("n_columns").alias("n_columns"),
        F.min("file_path").alias("example_file"),
        F.count_if("header_bom").alias("n_bom_files"),
    )


HEADER_VARIANTS_SQL = f"""
WITH {_LINES_SQL}
SELECT header_text, count(*) AS n_files, CAST(any_value(len(raw_names)) AS INTEGER) AS n_columns,
       min(file_path) AS example_file, count(*) FILTER (WHERE header_bom) AS n_bom_files
FROM heads GROUP BY header_text
"""


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean name of every header field; files whose clean names collide are rejected."""
    heads = ex.export_headers(_lines(spark, tables_dir))
    ok = heads.where(F.size(F.array_distinct("clean_names")) == F.size("clean_names"))
    zipped = ok.select("file_path", F.posexplode(F.arrays_zip("raw_names", "clean_names")).alias("pos0", "z"))
    return zipped.select(
        "file_path",
        (F.col("pos0") + 1).cast("int").alias("position"),
        F.col("z.raw_names").alias("raw_name"),
        F.col("z.clean_names").alias("clean_name"),
    )


def _clean_sql(x: str) -> str:
    inner = f"regexp_replace(regexp_replace(replace({x}, '\"', ''), '^\\s+|\\s+$', '', 'g'), '\\s+', '_', 'g')"
    return f"CASE WHEN {inner} = 'quality' THEN 'label' ELSE {inner} END"


NORMALIZE_HEADERS_SQL = f"""
WITH {_LINES_SQL},
c AS (SELECT file_path, raw_names, list_transform(raw_names, lambda x: {_clean_sql('x')}) AS clean FROM heads),
ok AS (SELECT * FROM c WHERE len(list_distinct(clean)) = len(clean))
SELECT file_path, CAST(p AS INTEGER) AS position, raw_names[p] AS raw_name, clean[p] AS clean_name
FROM (SELECT *, unnest(range(1, len(raw_names) + 1)) AS p FROM ok)
"""


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed header mapping applied to each export's raw names."""
    heads = ex.export_headers(_lines(spark, tables_dir))
    mapping = F.create_map(*[F.lit(x) for kv in ex.FIXED_HEADER_MAPPING.items() for x in kv])
    cols = heads.select("file_path", F.posexplode("raw_names").alias("pos0", "raw_name"))
    mapped = F.try_element_at(mapping, F.col("raw_name"))
    return cols.select(
        "file_path",
        (F.col("pos0") + 1).cast("int").alias("position"),
        "raw_name",
        F.coalesce(mapped, F.col("raw_name")).alias("new_name"),
        mapped.isNotNull().alias("mapped"),
    )


def _mapping_sql() -> str:
    rows = ", ".join(
        "('" + k.replace("'", "''") + "', '" + v + "')" for k, v in ex.FIXED_HEADER_MAPPING.items()
    )
    return f"m(raw, new) AS (VALUES {rows})"


RENAME_COLUMNS_SQL = f"""
WITH {_LINES_SQL}, {_mapping_sql()},
cols AS (SELECT file_path, CAST(p AS INTEGER) AS position, raw_names[p] AS raw_name
         FROM (SELECT *, unnest(range(1, len(raw_names) + 1)) AS p FROM heads))
SELECT file_path, position, raw_name, coalesce(m.new, raw_name) AS new_name, m.new IS NOT NULL AS mapped
FROM cols LEFT JOIN m ON cols.raw_name = m.raw
"""


def malformed_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: line endings, BOM, empty and repeated-header lines and line quality."""
    csv = read_table(spark, tables_dir, CSV_LINES)
    lines = ex.export_lines(csv)
    heads = ex.export_headers(lines)
    body = ex.with_headers(lines, heads)
    kinds = body.withColumn("kind", ex.line_kind(body))
    per_file_body = kinds.groupBy("file_path").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in
          (ex.EMPTY, ex.HEADER_REPEAT, ex.GOOD, ex.FIELD_COUNT, ex.EMPTY_FIELD, ex.NOT_A_NUMBER)]
    )
    per_file_all = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("had_cr").alias("crlf_lines")
    )
    j = per_file_all.join(heads.select("file_path", "header_bom"), "file_path", "left").join(
        per_file_body, "file_path", "left"
    )

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return j.select(
        "file_path",
        "n_lines",
        F.coalesce("header_bom", F.lit(False)).alias("has_bom"),
        "crlf_lines",
        z("n_empty").alias("n_empty"),
        z("n_header_repeat").alias("n_header_repeats"),
        z("n_good").alias("n_good"),
        z("n_field_count").alias("n_field_count"),
        z("n_empty_field").alias("n_empty_field"),
        z("n_not_a_number").alias("n_not_a_number"),
    )


def _kind_sql() -> str:
    clean = f"list_transform(h.raw_names, lambda x: {_clean_sql('x')})"
    dec = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"
    feats = ", ".join(f"'{f}'" for f in FEATURES)
    return f"""
body AS (
  SELECT l.*, h.header_text, len(h.raw_names) AS n_columns, {clean} AS clean,
         list_transform(string_split(l.text, ';'), lambda x: trim(x, ' ')) AS f
  FROM lines l JOIN heads h USING (file_path) WHERE l.line_no > 1),
kinds AS (
  SELECT *, CASE
    WHEN text = '' THEN 'empty'
    WHEN text = header_text THEN 'header_repeat'
    WHEN len(f) <> n_columns THEN 'field_count'
    WHEN list_bool_or(list_transform(f, lambda x: x = '')) THEN 'empty_field'
    WHEN NOT list_bool_and(list_transform(f, lambda x: regexp_full_match(x, {dec})))
      OR (list_position(clean, 'label') IS NOT NULL AND NOT coalesce(
            regexp_full_match(f[list_position(clean, 'label')], '[+-]?[0-9]+')
            AND TRY_CAST(f[list_position(clean, 'label')] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
      OR NOT list_has_all(clean, [{feats}]) THEN 'not_a_number'
    ELSE 'good' END AS kind
  FROM body)"""


MALFORMED_LINE_REPORT_SQL = f"""
WITH {_LINES_SQL},{_kind_sql()},
k AS (SELECT file_path, count(*) FILTER (WHERE kind = 'empty') AS n_empty,
             count(*) FILTER (WHERE kind = 'header_repeat') AS n_header_repeats,
             count(*) FILTER (WHERE kind = 'good') AS n_good,
             count(*) FILTER (WHERE kind = 'field_count') AS n_field_count,
             count(*) FILTER (WHERE kind = 'empty_field') AS n_empty_field,
             count(*) FILTER (WHERE kind = 'not_a_number') AS n_not_a_number FROM kinds GROUP BY file_path),
a AS (SELECT file_path, count(*) AS n_lines, count(*) FILTER (WHERE had_cr) AS crlf_lines FROM lines GROUP BY 1)
SELECT a.file_path, a.n_lines, coalesce(h.header_bom, false) AS has_bom, a.crlf_lines,
       coalesce(n_empty, 0) AS n_empty, coalesce(n_header_repeats, 0) AS n_header_repeats,
       coalesce(n_good, 0) AS n_good, coalesce(n_field_count, 0) AS n_field_count,
       coalesce(n_empty_field, 0) AS n_empty_field, coalesce(n_not_a_number, 0) AS n_not_a_number
FROM a LEFT JOIN heads h USING (file_path) LEFT JOIN k USING (file_path)
"""


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the inferred type of each clean column varies across files and roles."""
    heads, stats = _column_values(spark, tables_dir)
    cols = heads.select(
        "file_path", "role", F.posexplode("clean_names").alias("pos0", "column_name")
    ).select("file_path", "role", (F.col("pos0") + 1).alias("position"), "column_name")
    typed = cols.join(stats, ["file_path", "position"], "left").select(
        "column_name", "role", _inferred(F.col("n_values"), F.col("_all_int"), F.col("_all_dec")).alias("t")
    )
    out = typed.groupBy("column_name", "role").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("t") == "int").alias("n_int"),
        F.count_if(F.col("t") == "double").alias("n_double"),
        F.count_if(F.col("t") == "string").alias("n_string"),
    )
    kinds = (
        (F.col("n_int") > 0).cast("int") + (F.col("n_double") > 0).cast("int") + (F.col("n_string") > 0).cast("int")
    )
    return out.withColumn("drifting", kinds > 1)


SCHEMA_DRIFT_REPORT_SQL = f"""
WITH {_LINES_SQL},{_CELLS_SQL},
named AS (
  SELECT t.*, {_clean_sql('t.raw_name')} AS column_name,
         CASE WHEN contains(t.file_path, 'training_') THEN 'training'
              WHEN contains(t.file_path, 'validation_') THEN 'validation'
              WHEN contains(t.file_path, 'scoring_') THEN 'scoring' END AS role
  FROM typed t)
SELECT column_name, role, count(*) AS n_files,
       count(*) FILTER (WHERE inferred_type = 'int') AS n_int,
       count(*) FILTER (WHERE inferred_type = 'double') AS n_double,
       count(*) FILTER (WHERE inferred_type = 'string') AS n_string,
       count(DISTINCT inferred_type) > 1 AS drifting
FROM named GROUP BY column_name, role
"""


def load_train_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the training and the validation exports hold, kept apart.

    Each role has its row, even without files; ``non_empty`` tells whether it
    has data lines.  Jobs that train or evaluate on an empty role fail themselves.
    """
    path = F.col("file_path")
    wanted = read_table(spark, tables_dir, CSV_LINES).where(path.contains("training_") | path.contains("validation_"))
    lines = ex.export_lines(wanted)
    heads = ex.export_headers(lines)
    body = ex.with_headers(lines, heads.select("file_path", "header_text"))
    data = body.where((F.col("text") != "") & (F.col("text") != F.col("header_text")))
    per_file = data.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_data"))
    files = heads.join(per_file, "file_path", "left").select("role", "n_columns", F.coalesce("n_data", F.lit(0)).alias("n_data"))
    per_role = files.groupBy("role").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("n_data") == 0).alias("n_empty_files"),
        F.sum("n_data").alias("n_data_lines"),
        F.min("n_columns").cast("int").alias("n_columns_min"),
        F.max("n_columns").cast("int").alias("n_columns_max"),
    )
    roles = spark.createDataFrame([("training",), ("validation",)], "role string")
    counts = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("n_files", "n_empty_files", "n_data_lines")]
    return (
        roles.join(per_role, "role", "left")
        .select("role", *counts, "n_columns_min", "n_columns_max")
        .withColumn("non_empty", F.col("n_data_lines") > 0)
    )


LOAD_TRAIN_VALIDATION_SQL = f"""
WITH {_LINES_SQL},
f AS (
  SELECT h.file_path, CASE WHEN contains(h.file_path, 'training_') THEN 'training'
                           WHEN contains(h.file_path, 'validation_') THEN 'validation' END AS role,
         len(h.raw_names) AS n_columns,
         (SELECT count(*) FROM lines l WHERE l.file_path = h.file_path AND l.line_no > 1
            AND l.text <> '' AND l.text <> h.header_text) AS n_data
  FROM heads h)
SELECT role, count(f.file_path) AS n_files, count(*) FILTER (WHERE n_data = 0) AS n_empty_files,
       CAST(coalesce(sum(n_data), 0) AS BIGINT) AS n_data_lines, CAST(min(n_columns) AS INTEGER) AS n_columns_min,
       CAST(max(n_columns) AS INTEGER) AS n_columns_max, coalesce(sum(n_data), 0) > 0 AS non_empty
FROM (VALUES ('training'), ('validation')) r(role) LEFT JOIN f USING (role) GROUP BY role
"""


# -------------------------------------------------------------- ingestion

INGEST_COLUMNS = ["file_path", "line_no", "role", *FEATURES, ex.LABEL]


def ingest_exports(csv_lines: DataFrame, out_dir: str, role: str | None = None) -> str:
    """Parse export lines and write them once, split by outcome.

    ``outcome=good`` holds the typed rows, ``outcome=bad`` the quarantined
    lines with their text and reason, ``outcome=skipped`` empty lines and
    repeated headers.  Returns ``out_dir``.
    """
    if role is not None:
        # The file-name test reaches the Parquet scan, so other exports are never read.
        csv_lines = csv_lines.where(F.col("file_path").contains(f"{role}_"))
    kinds = ex.classified_lines(csv_lines)
    if role is not None:
        kinds = kinds.where(F.col("role") == role)
    outcome = (
        F.when(F.col("kind") == ex.GOOD, F.lit("good"))
        .when(F.col("kind").isin(ex.EMPTY, ex.HEADER_REPEAT), F.lit("skipped"))
        .otherwise(F.lit("bad"))
    )
    good = F.col("kind") == ex.GOOD
    values = ex.typed_values(kinds)
    out = kinds.select(
        "file_path",
        F.col("line_no").cast("int").alias("line_no"),
        "role",
        *[F.when(good, v).alias(n) for v, n in zip(values, [*FEATURES, ex.LABEL])],
        F.col("line").alias("text"),
        F.when(~good, F.col("kind")).alias("reason"),
        outcome.alias("outcome"),
    )
    write_table(out, out_dir, partition_by=["outcome"])
    return out_dir


INGESTED_SCHEMA = (
    "file_path string, line_no int, role string, "
    + ", ".join(f"{c} double" for c in FEATURES)
    + ", label int, text string, reason string, outcome string"
)


def read_ingested(spark: SparkSession, out_dir: str, outcome: str | None = None) -> DataFrame:
    """An ingestion's output, also when it holds no rows (e.g. no matching files)."""
    t = spark.read.schema(INGESTED_SCHEMA).parquet(out_dir)
    return t if outcome is None else t.where(F.col("outcome") == outcome)


def ingest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-file counts of good, bad and skipped lines of an ingestion."""
    t = read_ingested(spark, out_dir)
    return t.groupBy("file_path").agg(
        *[F.count_if(F.col("outcome") == o).alias(f"n_{o}") for o in ("good", "bad", "skipped")]
    )


def ingest_lab_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed good rows of every export file; bad lines are quarantined."""
    out = ingest_exports(read_table(spark, tables_dir, CSV_LINES), out_dir or work_dir(spark, "ingest_lab_exports"))
    good = read_ingested(spark, out, "good")
    return good.select(*INGEST_COLUMNS)


def _ingest_sql() -> str:
    vals = ", ".join(
        f"CAST(f[list_position(clean, '{c}')] AS DOUBLE) AS \"{c}\"" for c in FEATURES
    )
    return f"""
WITH {_LINES_SQL},{_kind_sql()}
SELECT file_path, CAST(line_no AS INTEGER) AS line_no,
       CASE WHEN contains(file_path, 'training_') THEN 'training'
            WHEN contains(file_path, 'validation_') THEN 'validation'
            WHEN contains(file_path, 'scoring_') THEN 'scoring' END AS role,
       {vals},
       CAST(CASE WHEN list_position(clean, 'label') IS NOT NULL THEN f[list_position(clean, 'label')] END AS INTEGER)
         AS label
FROM kinds WHERE kind = 'good'
"""


INGEST_LAB_EXPORTS_SQL = _ingest_sql()
